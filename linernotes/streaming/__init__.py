"""Structured Streaming jobs that keep the catalogue and like tables up to date."""
