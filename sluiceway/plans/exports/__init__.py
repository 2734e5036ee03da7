"""Datasets exported to the archive."""
