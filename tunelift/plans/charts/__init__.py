"""Reports on the daily music charts."""
