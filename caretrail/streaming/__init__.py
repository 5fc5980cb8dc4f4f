"""Streaming jobs that incrementally update tables as new files land in a snapshot.

Each job processes the files added since its last run with the same ``output`` and then stops, so
data freshness depends on the schedule. No job uses a watermark, because rows can be entered years
late and must still be counted.
"""
