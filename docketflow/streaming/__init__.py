"""Structured Streaming jobs: parse, ingest and refresh as pages arrive."""
