"""Streaming jobs that write readings from the topic to storage."""
