"""Structured Streaming jobs over crawled posts arriving as files."""
