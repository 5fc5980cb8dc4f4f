"""Cohort analytics for HIV treatment programmes on Apache Spark."""

__version__ = "0.1.0"
