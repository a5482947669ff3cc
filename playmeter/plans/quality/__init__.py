"""Data quality checks and reconciliation. Parquet enforces no constraints, so integrity relies on these alone."""
