"""Structured Streaming jobs that incrementally update stored tables while a crawl is running."""
