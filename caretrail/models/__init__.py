"""Spark ML models that help sites prioritise outreach."""
