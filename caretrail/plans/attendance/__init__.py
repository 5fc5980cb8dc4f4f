"""Drug pickup attendance: adherence, lateness, care episodes and survival analysis."""
