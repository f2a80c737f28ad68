"""Counts and rankings kept current from append-only log files with Structured Streaming."""
