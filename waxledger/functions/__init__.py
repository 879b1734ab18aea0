"""Column expressions, plus two small helpers that run in Python workers."""
