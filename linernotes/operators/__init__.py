"""Skew-resistant DataFrame operators that keep partitions balanced when the data has hot keys."""
