"""Spatial analysis jobs over neighbouring stations."""
