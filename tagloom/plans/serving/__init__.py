"""Bulk-load exports for the key-value stores, and validation of the exported data."""
