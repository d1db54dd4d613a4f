"""Joined views of the six customer tables."""
