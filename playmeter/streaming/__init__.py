"""Structured Streaming jobs that incrementally update lake tables.

Readings can arrive days late, so only ``dedup`` uses a watermark. Inherently small state, such as
one row per hour, lives in Spark's state store. State that grows with the number of titles lives in
the target table: each micro-batch is aggregated and merged into the affected day partitions.
"""
