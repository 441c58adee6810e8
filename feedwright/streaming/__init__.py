"""Structured Streaming ingestion, for feeds that need lower latency than scheduled batch runs."""
