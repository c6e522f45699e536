"""Structured Streaming jobs that keep the derived yard tables current."""
