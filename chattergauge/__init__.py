"""Keyword monitoring on Spark: sentiment, topic and keyword analysis of news and comments."""

__version__ = "0.1.0"
