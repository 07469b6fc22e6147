"""Batch jobs. Each exposes a ``run`` function that reads its input, writes its output and returns a report."""
