"""Encode releases as feature vectors of label words, year and rating."""
