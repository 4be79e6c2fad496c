"""Retail analytics on Spark: builds validated marts and reports from raw feeds."""

__version__ = "0.1.0"
