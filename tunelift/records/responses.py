"""Parse the collector's four types of raw API responses. Duplicate rows are kept unless noted."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.functions import evaluate_once
from tunelift.functions.json_values import json_members, json_text, with_json_record
from tunelift.functions.numbers import parse_count
from tunelift.functions.times import parse_duration, parse_timestamp
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key, last_per_key
from tunelift.sources.schemas import RECOGNITION_SCHEMA, TRACK_FIELDS

MAX_SHORT_SECONDS = 60
POLL_SECONDS = 30


class Responses(NamedTuple):
    """The four response DataFrames, named after their tables."""

    search_responses: DataFrame
    channel_responses: DataFrame
    video_responses: DataFrame
    recognition_responses: DataFrame


def succeeded() -> Column:
    """Return whether the HTTP status is 200. Never null."""
    return F.expr("http_status <=> 200")


def refused() -> Column:
    """Return whether the HTTP status is 403, as when the API quota is exhausted. Never null."""
    return F.expr("http_status <=> 403")


def is_good() -> Column:
    """Return whether the request succeeded and returned at least one item. Never null."""
    return F.expr("http_status <=> 200 AND items IS NOT NULL AND size(items) > 0")


def _first_item_field(path: str) -> Column:
    """Extract a field of the first item. Selecting the field before indexing enables nested schema pruning."""
    return F.expr(f"get(items.{path}, 0)")


def with_first_listed_video(search_responses: DataFrame) -> DataFrame:
    """Add the raw fields of the first video in each search response."""
    return search_responses.withColumns(
        {
            "video_id": _first_item_field("id.videoId"),
            "title": _first_item_field("snippet.title"),
            "description": _first_item_field("snippet.description"),
            "published_at": _first_item_field("snippet.publishedAt"),
        }
    )


def _mark_sightings(polls: DataFrame) -> DataFrame:
    parsed = polls.withColumn(
        "published_at", evaluate_once(parse_timestamp("published_at"))
    )
    has_valid_video = F.expr(
        "video_id IS NOT NULL AND video_id != '' AND published_at IS NOT NULL"
    )
    return parsed.withColumn("is_sighting", succeeded() & has_valid_video)


def decode_polls(search_responses: DataFrame) -> DataFrame:
    """Add each poll's first video and ``is_sighting``: whether it succeeded with a video ID and a valid timestamp."""
    return _mark_sightings(with_first_listed_video(search_responses))


def sightings(search_responses: DataFrame) -> DataFrame:
    """Return the successful polls with a valid ID and timestamp for the channel's latest video."""
    return (
        decode_polls(search_responses)
        .filter("is_sighting")
        .drop("is_sighting", "http_status", "items")
    )


def distinct_sightings(polls: DataFrame) -> DataFrame:
    """Return the minimum ``poll_id`` and ``seen_at`` of valid polls per run, channel, video and publish time.

    Expects the output of ``with_first_listed_video``. Most polls duplicate the previous one, so map-side
    aggregation reduces them before any timestamps are parsed.
    """
    group_keys = ["run_id", "channel_id", "video_id", "published_at"]
    first_polls = polls.groupBy(*group_keys, "http_status").agg(
        F.min("poll_id").alias("poll_id"), F.min("polled_at").alias("seen_at")
    )
    return (
        _mark_sightings(first_polls)
        .filter("is_sighting")
        .select(*group_keys, "poll_id", "seen_at")
    )


def first_sightings(polls: DataFrame) -> DataFrame:
    """Return the full row of the first valid poll per run, video and publish time.

    Expects the output of ``with_first_listed_video``.
    """
    first_polls = first_per_key(
        polls.filter(succeeded()), ["run_id", "video_id", "published_at"], ["poll_id"]
    )
    return (
        _mark_sightings(first_polls)
        .filter("is_sighting")
        .drop("is_sighting", "http_status")
    )


def sighted_videos(search_responses: DataFrame) -> DataFrame:
    """Extract the first video of each search response and deduplicate with ``distinct_sightings``."""
    return distinct_sightings(with_first_listed_video(search_responses))


def channel_lookups(channel_responses: DataFrame) -> DataFrame:
    """Return the channel name and counts from each successful, non-empty lookup.

    There is one lookup per collector run. Counts that cannot be parsed are null.
    """
    return channel_responses.filter(is_good()).select(
        "run_id", "channel_id", "started_at", *channel_attribute_columns()
    )


def channel_attribute_columns() -> list[Column]:
    """Return the name, subscriber count and view count columns of a channel response."""
    return [
        _first_item_field("snippet.title").alias("channel_name"),
        parse_count(_first_item_field("statistics.subscriberCount")).alias(
            "total_subscribers"
        ),
        parse_count(_first_item_field("statistics.viewCount")).alias("total_views"),
    ]


def run_starts(channel_responses: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``started_at`` for runs whose lookup found the channel. Other runs collect no data."""
    return channel_responses.filter(is_good()).select("run_id", "started_at")


def published_during_run(videos: DataFrame, channel_responses: DataFrame) -> DataFrame:
    """Keep videos published strictly after their collector run started."""
    with_start = lookup(videos, run_starts(channel_responses), ["run_id"])
    return with_start.filter("published_at > started_at").drop("started_at")


def duration_seconds() -> Column:
    """Return a video response's duration in seconds, or null if it cannot be parsed."""
    return parse_duration(_first_item_field("contentDetails.duration"))


def lengths(video_responses: DataFrame) -> DataFrame:
    """Return the raw ``duration`` and ``duration_seconds`` (null if invalid) of successful, non-empty responses."""
    return video_responses.filter(is_good()).select(
        "response_id",
        "video_id",
        _first_item_field("contentDetails.duration").alias("duration"),
        duration_seconds().alias("duration_seconds"),
    )


def parse_recognitions(recognition_responses: DataFrame) -> DataFrame:
    """Parse each response into ``music_status`` (recognized, none or error), track fields and ``error_code``."""
    has_result = F.size(json_members("answer.result")) > 0
    status = (
        F.when(~succeeded() | F.isnull("answer"), "error")
        .when((F.col("answer.status") == "success") & has_result, "recognized")
        .otherwise("none")
    )
    parsed = with_json_record(
        recognition_responses, "body", RECOGNITION_SCHEMA, "answer"
    )
    result = F.expr("IF(music_status = 'recognized', answer.result, NULL)")
    fields = {
        f"track_{name}": json_text(result, name, "body", "$.result")
        for name in TRACK_FIELDS
    }
    fields["error_code"] = F.col("answer.error.error_code")
    return (
        parsed.withColumn("music_status", status)
        .withColumns(fields)
        .drop("answer", "body")
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the response with the highest ``response_id`` per video, so retries supersede earlier attempts."""
    return last_per_key(responses, ["video_id"], ["response_id"])
