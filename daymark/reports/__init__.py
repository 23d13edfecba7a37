"""Read-only table status reports and dashboard metrics."""
