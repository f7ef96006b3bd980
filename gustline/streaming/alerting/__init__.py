"""Streaming jobs that generate alerts, notices and warnings from the topic."""
