"""Validation of API requests before they are served."""
