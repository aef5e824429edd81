"""Query entry points: each takes (spark, tables_path) and returns a DataFrame."""
