"""Append-only writers. They add files and never overwrite or delete existing data."""
