"""Decode, validate and deduplicate upload events from the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.functions import evaluate_once
from tunelift.functions.json_values import json_text, with_json_record
from tunelift.functions.numbers import parse_count
from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import parse_timestamp
from tunelift.operators.ranking import last_per_key
from tunelift.sources.schemas import EVENT_SCHEMA, TRACK_FIELDS

TRACK_KEYS = ["track_title", "track_artist"]

_MUSIC_STATUS_SQL = """
    CASE WHEN try_cast(event.music_track AS struct<>) IS NOT NULL THEN 'recognized'
         WHEN to_json(event.music_track) = 'false' THEN 'none'
         ELSE 'error'
    END
"""
_REJECT_REASON_SQL = """
    CASE WHEN event IS NULL THEN IF(trim(payload) != '', 'malformed', 'empty')
         WHEN event.video_id IS NULL OR event.video_id = '' THEN 'no_video_id'
         WHEN published_at IS NULL THEN 'bad_published_at'
         WHEN total_subscribers IS NULL THEN 'bad_subscribers'
    END
"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's payload into columns and add a rejection ``reason``, null for valid events.

    ``published_text`` holds the raw timestamp string. ``music_status`` distinguishes a recognized track
    from ``false`` (no track found) and any other value (recognition failed). Supports streaming DataFrames.
    """
    track = {
        f"track_{name}": json_text(
            "event.music_track", name, "payload", "$.music_track"
        )
        for name in TRACK_FIELDS
    }
    return (
        with_json_record(messages, "payload", EVENT_SCHEMA, "event")
        .withColumn(
            "published_at", evaluate_once(parse_timestamp("event.published_at"))
        )
        .withColumn(
            "total_subscribers", parse_count("event.channel_info.total_subscribers")
        )
        .withColumn("total_views", parse_count("event.channel_info.total_views"))
        .withColumns(track)
        .selectExpr(
            "* EXCEPT (event)",
            *(f"event.{name}" for name in ("video_id", "title", "description")),
            "event.published_at AS published_text",
            *(f"event.channel_info.{name}" for name in ("channel_id", "channel_name")),
            f"{_MUSIC_STATUS_SQL} AS music_status",
            f"{_REJECT_REASON_SQL} AS reason",
        )
        .withColumn(
            "has_track", F.expr("track_title IS NOT NULL AND track_artist IS NOT NULL")
        )
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """Return decoded events with a video ID, a valid timestamp and a subscriber count. Duplicates are kept."""
    is_valid = (
        "video_id != '' AND published_at IS NOT NULL AND total_subscribers IS NOT NULL"
    )
    return decode_messages(messages).filter(is_valid).drop("payload", "reason")


def latest_events(events: DataFrame) -> DataFrame:
    """Return the event with the highest ``event_no`` for each video."""
    return last_per_key(events, ["video_id"], ["event_no"])


def uploads(messages: DataFrame) -> DataFrame:
    """Return the latest valid event for each video."""
    return latest_events(valid_events(messages))


def filter_events_with_tracks(events: DataFrame) -> DataFrame:
    """Keep events with a track title and artist, normalizing both to NFC."""
    return events.filter("has_track").withColumns(
        {name: normalize_nfc(name) for name in TRACK_KEYS}
    )
