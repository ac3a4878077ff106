"""Structured Streaming ingestion of aggregate files and raw flow files."""
