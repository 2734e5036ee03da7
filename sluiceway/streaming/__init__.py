"""Streaming jobs that update tables and the archive as rows and requests arrive."""
