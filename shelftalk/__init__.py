"""Sample, clean, score and summarize book reviews with Spark."""

__version__ = "0.1.0"
