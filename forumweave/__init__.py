"""Merge Q&A forum archives into a single warehouse and analyse it with Spark."""

__version__ = "0.1.0"
