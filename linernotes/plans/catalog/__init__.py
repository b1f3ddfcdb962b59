"""Maintenance, exports and summaries of the stored catalog."""
