"""Reports that track channels over time."""
