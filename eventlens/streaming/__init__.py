"""Structured Streaming jobs with checkpointed state over folders that
receive log files or event files."""
