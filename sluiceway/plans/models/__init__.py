"""Predictive models trained on the source tables."""
