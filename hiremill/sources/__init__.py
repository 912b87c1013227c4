"""Readers for the crawler's tables, company feeds and workspace files."""
