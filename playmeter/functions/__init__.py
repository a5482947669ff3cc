"""Column expressions shared across jobs. All use Spark's built-in functions rather than UDFs."""
