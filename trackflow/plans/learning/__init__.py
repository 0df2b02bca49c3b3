"""Models fitted to the tracks: curve fitting, clustering, classification and forecasting."""
