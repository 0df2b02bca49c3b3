"""Spatial analyses: home ranges, encounters, shared sites and hubs."""
