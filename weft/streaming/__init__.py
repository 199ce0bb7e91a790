"""Structured Streaming jobs: frontier admission, indexing, extraction and search on streams."""
