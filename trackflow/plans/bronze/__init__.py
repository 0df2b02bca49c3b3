"""Bronze layer: ingest raw records from the web service, CSV exports and the raw archive."""
