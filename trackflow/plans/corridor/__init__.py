"""Migration corridors and each animal's deviation from its species' corridor."""
