"""Streaming jobs that maintain wind summary tables from the topic, including late readings."""
