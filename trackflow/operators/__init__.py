"""Distributed operators that return exact results even on heavily skewed data."""
