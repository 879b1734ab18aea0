"""Analytical queries on genres, releases and artists that span multiple catalogue tables."""
