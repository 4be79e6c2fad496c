"""Data quality: declarative checks, integrity audits, profiling, and quarantine of invalid rows."""
