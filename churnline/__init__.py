"""Load, validate and analyse telecom customer records with PySpark."""

__version__ = "0.1.0"
