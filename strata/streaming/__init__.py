"""Structured Streaming jobs for arriving sales data."""
