"""Typed readers for the yard tables and the ingest jobs that land raw feeds."""
