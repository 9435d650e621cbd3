"""Data quality checks for trips: duplicates, validation, profiling, gaps, drift and outliers."""
