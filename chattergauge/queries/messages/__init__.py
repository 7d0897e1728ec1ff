"""Queries that read and enrich records from the message topic."""
