"""Reports on the event log's message contents and arrival latency."""
