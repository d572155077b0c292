"""Structured Streaming ingest and streaming summaries."""
