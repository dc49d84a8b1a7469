"""Whole jobs: the ingest run and the reports built on it."""
