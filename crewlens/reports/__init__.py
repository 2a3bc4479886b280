"""Reports for dashboard tiles, charts and lists. Each takes a table or export and returns a DataFrame."""
