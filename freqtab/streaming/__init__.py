"""Structured Streaming jobs that keep counts and current rows up to date."""
