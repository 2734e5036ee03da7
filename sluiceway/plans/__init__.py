"""Batch jobs, grouped by domain.

Each module defines its logic as DataFrame transformations, followed by one entry point per job that
takes ``(spark, data_dir)`` and reads the source tables from that directory.
"""
