"""Approximate aggregates from small, mergeable sketches, for sizing and monitoring."""
