"""Warehouse tables and reports for vendor-supplied prospects."""
