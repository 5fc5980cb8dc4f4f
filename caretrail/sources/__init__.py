"""Readers for warehouse snapshots and for CSV extracts submitted by sites."""
