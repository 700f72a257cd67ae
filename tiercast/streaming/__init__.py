"""Structured Streaming jobs: continuous sessions and reports, deduplication, feed ingest."""
