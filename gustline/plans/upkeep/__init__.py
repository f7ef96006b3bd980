"""Maintenance jobs that repair, compact, migrate and export the data stores."""
