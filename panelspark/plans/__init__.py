"""Composite jobs: the batch pipeline, the dashboard questions and incremental refresh."""
