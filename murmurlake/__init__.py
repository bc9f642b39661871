"""Sentiment analytics over streams of social posts, from raw feed to dashboard, on Apache Spark."""

__version__ = "0.1.0"
