"""Helpers for building tables and comparing results."""
