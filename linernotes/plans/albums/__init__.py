"""Album counts, artist rankings and their pagination."""
