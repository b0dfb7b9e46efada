"""Continuous loading of report rows with Structured Streaming."""
