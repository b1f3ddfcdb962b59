"""Column expressions for cleaning, parsing, match keys, pagination cursors and time arithmetic."""
