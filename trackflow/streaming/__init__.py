"""Structured Streaming jobs that keep tables up to date between the weekly runs.

Tags can deliver fixes years late and correct them afterwards, so no job uses a watermark. Each job
converges to the same table regardless of arrival order, micro-batch boundaries and restarts.
"""
