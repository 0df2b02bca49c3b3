"""Gold layer: sightings, movements, the weekly report and their data quality checks."""
