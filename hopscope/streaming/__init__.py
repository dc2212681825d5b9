"""Structured Streaming jobs that watch folders and incrementally update reports as packets arrive."""
