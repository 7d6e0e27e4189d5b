"""Structured Streaming jobs: continuous feed ingest, running aggregates, latest battery state and alerts."""
