"""Statistics and models computed across all series."""
