"""Joins, aggregations and windows that make up the analyses."""
