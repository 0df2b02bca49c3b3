"""Pipeline runs: the scoring stage, run history and alerts, and the weekly refresh."""
