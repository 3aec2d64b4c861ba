"""Spark jobs for a school network's records, logs, payments and maps."""

__version__ = "0.1.0"
