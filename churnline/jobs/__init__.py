"""Batch jobs that publish messages or write tables."""
