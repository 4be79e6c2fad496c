"""Readers and writers for raw feeds, CSV files, warehouse schemas and incrementally maintained tables."""
