"""Storage for tables and intermediate results."""
