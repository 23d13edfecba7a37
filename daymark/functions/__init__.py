"""Column expressions that are independent of the system clock and the session time zone."""
