"""Queries for sentiment scoring and the remote scorer's call log."""
