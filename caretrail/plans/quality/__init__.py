"""Data quality checks that flag records for manual review."""
