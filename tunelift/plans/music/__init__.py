"""Reports on music usage in shorts and its effect on performance."""
