"""Data sources and storage: input tables, raw files and persisted tables."""
