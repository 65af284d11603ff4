"""Reports on video-level performance and features."""
