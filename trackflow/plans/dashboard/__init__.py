"""Datasets for the dashboard map and its summary metrics."""
