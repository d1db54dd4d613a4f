"""Data sources: message topics and landing folders."""
