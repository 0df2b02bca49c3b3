"""Per-animal movement analyses: distances, gaps, rest periods and timing."""
