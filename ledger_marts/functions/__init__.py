"""Column expressions for exact monetary arithmetic, wall-clock time and strict CSV parsing."""
