"""Sinks that remain consistent when a write fails or is retried."""
