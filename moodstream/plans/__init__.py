"""Whole jobs over the tables; each takes (spark, base_dir, ...) and returns a DataFrame."""
