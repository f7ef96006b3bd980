"""Data sources and sinks: tables, topics, stores, the weather API and email."""
