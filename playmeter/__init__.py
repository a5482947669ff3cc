"""Game-market analytics on Spark: from raw API responses to a monitored star schema."""

__version__ = "0.1.0"
