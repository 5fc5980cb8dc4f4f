"""Viral load and CD4 datasets."""
