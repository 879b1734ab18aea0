"""Extract catalogue rows from raw pages and load them into a store."""
