"""Structured Streaming jobs for the live feed and the landing directory."""
