"""Structured Streaming jobs over a drop folder of transaction files."""
