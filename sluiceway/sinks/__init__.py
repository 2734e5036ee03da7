"""Sinks for delivery files, partitioned tables and merge-on-read tables."""
