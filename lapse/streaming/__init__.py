"""Incremental maintenance of the deduplicated daily table with Structured Streaming."""
