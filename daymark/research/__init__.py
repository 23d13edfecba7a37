"""Momentum, volatility and co-movement analyses of the daily table."""
