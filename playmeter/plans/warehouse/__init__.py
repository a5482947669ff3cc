"""The star schema: daily aggregates, promotion jobs and reporting queries."""
