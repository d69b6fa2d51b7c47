"""Structured Streaming jobs: incremental enrichment and call-log health."""
