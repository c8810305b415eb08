"""Streaming ETL and analytics for feeds of short JSON status messages, on PySpark."""

__version__ = "0.1.0"
