"""Ingestion jobs that build requests, tables and messages from stations, responses and archives."""
