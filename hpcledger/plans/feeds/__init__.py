"""Jobs that parse the feeds and run data quality checks."""
