"""Read-only data quality checks on the extract, lookups and published tables."""
