"""Scans and sinks: delimited text, JDBC, corpora, media files and vectors."""
