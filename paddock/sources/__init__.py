"""Readers of the delivered feed: file tables, parsed documents and run requests."""
