"""Warehouse maintenance jobs: typed load, date corrections, delivery merges and quarterly run."""
