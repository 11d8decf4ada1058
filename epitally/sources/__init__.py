"""Readers for all input sources: tables, the feed, CSV files and positional rows."""
