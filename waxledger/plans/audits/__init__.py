"""Data quality checks for a stored catalogue."""
