"""Data quality jobs that detect duplicates, late data, inactive stations and message loss."""
