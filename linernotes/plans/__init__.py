"""Batch jobs and reports, one package per domain."""
