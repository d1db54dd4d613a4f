"""Schema definitions for the customer record and the stored tables."""
