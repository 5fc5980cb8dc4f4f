"""Current treatment status and patient status transitions over time."""
