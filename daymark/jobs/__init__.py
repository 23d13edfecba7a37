"""Entry points that read a warehouse, apply a plan and write the result in a safe order."""
