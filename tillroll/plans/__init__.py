"""End-to-end pipelines: source loading, validated builds, trial builds and releases."""
