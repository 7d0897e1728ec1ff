"""Queries that read and publish provider responses and archived posts."""
