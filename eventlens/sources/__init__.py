"""Readers and writers: stored Parquet tables, JSON event lines and files,
numbered line readers (batch and streaming) and the typed catalog."""
