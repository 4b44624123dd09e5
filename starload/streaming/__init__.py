"""Continuous loads and monitors built on Structured Streaming."""
