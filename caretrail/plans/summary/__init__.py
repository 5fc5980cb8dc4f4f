"""Summary views for analysts, and the regimen reports that build on them."""
