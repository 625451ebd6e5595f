"""Structured Streaming jobs: resumable appends and keyed merges of arriving batches."""
