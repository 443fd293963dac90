"""The study's jobs and reports. Each public job takes (spark, base_path) and returns a DataFrame."""
