"""Queries for vocabularies, keyword extraction and topic models."""
