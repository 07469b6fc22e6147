"""Readers and writers for review exports, stop-word files, stage directories and stored tables."""
