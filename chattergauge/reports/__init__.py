"""Aggregate reports for analysts and pipeline operators."""
