"""Structured Streaming jobs over landed files: incremental merges and running counts."""
