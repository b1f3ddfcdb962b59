"""Music catalogue ingestion, statistics and like analytics on Apache Spark."""

__version__ = "0.1.0"
