"""Structured Streaming over the landing folder of delta files."""
