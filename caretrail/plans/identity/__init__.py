"""Identity resolution for patient records across sites and card numbers."""
