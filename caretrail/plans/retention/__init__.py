"""Cohort analyses of retention in care after treatment initiation."""
