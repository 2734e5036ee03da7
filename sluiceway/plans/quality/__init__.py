"""Data quality audits to run on the source tables before delivery."""
