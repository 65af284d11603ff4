"""Schemas for all inputs."""

# The 25 fields of a chart record, in file order, with their types.
CHART_FIELDS = {
    "spotify_id": "string",
    "name": "string",
    "artists": "string",
    "daily_rank": "int",
    "daily_movement": "int",
    "weekly_movement": "int",
    "country": "string",
    "snapshot_date": "string",
    "popularity": "int",
    "is_explicit": "boolean",
    "duration_ms": "int",
    "album_name": "string",
    "album_release_date": "string",
    "danceability": "float",
    "energy": "float",
    "key": "int",
    "loudness": "float",
    "mode": "int",
    "speechiness": "float",
    "acousticness": "float",
    "instrumentalness": "float",
    "liveness": "float",
    "valence": "float",
    "tempo": "float",
    "time_signature": "int",
}
AUDIO_FEATURES = [
    name for name, sql_type in CHART_FIELDS.items() if sql_type == "float"
]

# The top-level keys of an upload event, mapped to their nested keys.
EVENT_LAYOUT = {
    "video_id": (),
    "title": (),
    "description": (),
    "published_at": (),
    "channel_info": ("channel_id", "channel_name", "total_subscribers", "total_views"),
    "music_track": ("title", "artist", "album", "release_date"),
}
TRACK_FIELDS = EVENT_LAYOUT["music_track"]

# Counts are strings because they may be quoted. music_track is a variant: an object, false or null.
EVENT_SCHEMA = """
    video_id string, title string, description string, published_at string,
    channel_info struct<channel_id string, channel_name string, total_subscribers string, total_views string>,
    music_track variant
"""

RECOGNITION_SCHEMA = "status string, result variant, error struct<error_code string>"

TRAINING_SCHEMA = """
    video_id string, title string, description string, published_at string,
    channel_info struct<channel_id string, channel_name string, total_subscribers bigint, total_views bigint>,
    music_track int, video_nviews bigint, video_nlikes bigint, video_ncomments bigint
"""

TABLE_SCHEMAS = {
    "search_responses": """
        poll_id bigint, run_id bigint, channel_id string, polled_at timestamp, http_status int,
        items array<struct<
            id struct<videoId string>,
            snippet struct<title string, description string, publishedAt string>
        >>
    """,
    "channel_responses": """
        run_id bigint, channel_id string, started_at timestamp, http_status int,
        items array<struct<
            snippet struct<title string>,
            statistics struct<subscriberCount string, viewCount string>
        >>
    """,
    "video_responses": """
        response_id bigint, video_id string, fetched_at timestamp, http_status int,
        items array<struct<contentDetails struct<duration string>>>
    """,
    "recognition_responses": "response_id bigint, video_id string, fetched_at timestamp, http_status int, body string",
    "upload_events": "event_no bigint, message_key string, received_at timestamp, payload string",
    "video_stats": """
        reading_id bigint, video_id string, channel_id string, read_at timestamp,
        view_count bigint, like_count bigint, comment_count bigint
    """,
    "video_history": f"line_no bigint, {TRAINING_SCHEMA}",
    "chart_entries": "line_no bigint, "
    + ", ".join(f"{name} {sql_type}" for name, sql_type in CHART_FIELDS.items()),
    "chart_updates": "line_no bigint, delivered_at timestamp, csv_line string",
    "markets": "country string, region_name string",
}
