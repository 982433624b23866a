"""Models trained on the ratings and tag genome data."""
