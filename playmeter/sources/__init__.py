"""Data sources and sinks: the lake, the journal, topics and raw input formats."""
