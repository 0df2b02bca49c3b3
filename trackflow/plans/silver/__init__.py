"""Silver layer: typed, deduplicated fixes and the clean table that stores them."""
