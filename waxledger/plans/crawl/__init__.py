"""Crawl state: discovered links, visited URLs, request outcomes and pending work."""
