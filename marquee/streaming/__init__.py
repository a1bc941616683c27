"""Structured Streaming jobs over landing folders of feed files and change batches."""
