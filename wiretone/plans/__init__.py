"""Batch jobs that connect sources, operators and sinks."""
