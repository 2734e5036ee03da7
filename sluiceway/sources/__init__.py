"""Source readers for Parquet tables, databases, per-tenant copies and delivered files."""
