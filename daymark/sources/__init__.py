"""Readers for landed responses and files, and table storage."""
