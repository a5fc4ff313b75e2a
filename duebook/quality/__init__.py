"""Read-only data quality checks for defects, constraint violations, duplicates and outliers."""
