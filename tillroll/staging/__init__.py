"""Staging layer: typed views and the current, deduplicated facts that reports are built on."""
