"""WARC web archive processing and derived records."""
