"""The four fact tables and their reconciliation jobs."""
