"""Structured Streaming jobs: export ingest, meeting activity, and the live club table."""
