"""Parse raw feed lines into normalized, keyed track records and report on feed data quality."""
