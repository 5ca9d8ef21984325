"""Ingestion and data profiling of the raw feeds."""
