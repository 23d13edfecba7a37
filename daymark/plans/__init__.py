"""DataFrame transformations for each job. Nothing in this package writes to a table."""
