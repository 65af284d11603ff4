"""Reports on the collector's API responses and coverage gaps."""
