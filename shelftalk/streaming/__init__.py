"""Structured Streaming jobs that incrementally update output directories and tables as reviews arrive."""
