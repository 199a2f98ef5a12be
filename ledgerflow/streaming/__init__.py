"""Structured Streaming jobs: ingest, count, audit, merge and the application."""
