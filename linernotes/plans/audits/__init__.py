"""Data quality checks for constraints that a relational database would enforce on write."""
