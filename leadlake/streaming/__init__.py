"""Structured Streaming loads and reports."""
