"""Collector job: emit one upload event for each new short found in the landed responses."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import format_timestamp
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key
from tunelift.records.responses import (
    MAX_SHORT_SECONDS,
    Responses,
    channel_lookups,
    decode_polls,
    duration_seconds,
    is_good,
    latest_responses,
    lengths,
    parse_recognitions,
    sightings,
    succeeded,
)
from tunelift.session import run_concurrently
from tunelift.sources.schemas import EVENT_LAYOUT, TRACK_FIELDS
from tunelift.sources.tables import read_tables
from tunelift.storage import folders
from tunelift.storage.versions import publish_table
from tunelift.storage.workspace import materialized, output_path

VIDEO_URL_PREFIX = "https://video.example/watch?v="


def assemble_shorts(
    responses: Responses,
    max_seconds: int = MAX_SHORT_SECONDS,
    url_prefix: str = VIDEO_URL_PREFIX,
) -> DataFrame:
    """Build one flat row per short published during a run, from its first search result, channel and music.

    Most polls repeat the previous one, so results are deduplicated per run before any joins.
    """
    first_in_run = first_per_key(
        sightings(responses.search_responses),
        ["run_id", "video_id", "published_at"],
        ["poll_id"],
    )
    channels = channel_lookups(responses.channel_responses).fillna(
        0, ["total_subscribers", "total_views"]
    )
    new_videos = lookup(first_in_run.drop("channel_id"), channels, ["run_id"]).filter(
        "published_at > started_at"
    )
    short_videos = latest_responses(lengths(responses.video_responses)).filter(
        F.col("duration_seconds") <= max_seconds
    )
    return (
        first_per_key(new_videos, ["video_id"], ["poll_id"])
        .join(short_videos, "video_id", "left_semi")
        .join(
            latest_responses(parse_recognitions(responses.recognition_responses)),
            "video_id",
            "left",
        )
        .select(
            "video_id",
            "title",
            "description",
            format_timestamp("published_at").alias("published_at"),
            *EVENT_LAYOUT["channel_info"],
            F.coalesce("music_status", F.lit("error")).alias("music_status"),
            *(f"track_{name}" for name in TRACK_FIELDS),
            F.concat(F.lit(url_prefix), "video_id").alias("video_url"),
        )
    )


def event_json() -> Column:
    """Serialize an ``assemble_shorts`` row as nested JSON. ``music_track`` is an object, false (none) or null (failed)."""
    track = F.to_variant_object(
        F.struct(*(F.col(f"track_{name}").alias(name) for name in TRACK_FIELDS))
    )
    status = F.col("music_status")
    nested_fields = {
        "channel_info": F.struct(*EVENT_LAYOUT["channel_info"]),
        "music_track": F.when(status == "recognized", track).when(
            status == "none", F.parse_json(F.lit("false"))
        ),
    }
    event = F.struct(
        *(nested_fields.get(key, F.col(key)).alias(key) for key in EVENT_LAYOUT)
    )
    return F.to_json(event, {"ignoreNullFields": "false"})


def find_unusable_responses(responses: Responses) -> DataFrame:
    """Return the ``failed``, ``empty`` and ``unreadable`` responses, identified by source table and request ID."""
    checks = {
        "search_responses": (
            decode_polls(responses.search_responses),
            "poll_id",
            is_good(),
            F.col("is_sighting"),
        ),
        "channel_responses": (
            responses.channel_responses,
            "run_id",
            is_good(),
            F.lit(True),
        ),
        "video_responses": (
            responses.video_responses,
            "response_id",
            is_good(),
            duration_seconds().isNotNull(),
        ),
        "recognition_responses": (
            parse_recognitions(responses.recognition_responses),
            "response_id",
            F.lit(True),
            F.col("music_status") != "error",
        ),
    }
    checked_dfs = (
        df.select(
            F.lit(source).alias("source"),
            F.col(id_column).alias("request_id"),
            "http_status",
            F.when(~succeeded(), "failed")
            .when(~has_payload, "empty")
            .when(~is_parseable, "unreadable")
            .alias("reason"),
        )
        for source, (df, id_column, has_payload, is_parseable) in checks.items()
    )
    return reduce(DataFrame.union, checked_dfs).filter("reason IS NOT NULL").distinct()


@report
def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests whose responses the collector rejects, so that they can be retried."""
    return find_unusable_responses(
        Responses(*read_tables(spark, data_dir, *Responses._fields))
    )


def read_logged_video_ids(spark: SparkSession, event_dir: str) -> DataFrame:
    """Read the ``video_id`` of each line in the event log."""
    folders.make_folder(spark, event_dir)
    return spark.read.schema("video_id string").json(event_dir)


def append_events(shorts: DataFrame, event_dir: str) -> None:
    """Append a JSON line for each short that is not already in the event log."""
    new_shorts = shorts.join(
        read_logged_video_ids(shorts.sparkSession, event_dir), "video_id", "left_anti"
    )
    new_shorts.select(event_json()).write.mode("append").text(event_dir)


def collect_shorts(responses: Responses, event_dir: str, rejects_dir: str) -> DataFrame:
    """Append new shorts to the event log, publish the unusable responses, and return all shorts found."""

    def write_events() -> DataFrame:
        shorts = materialized(assemble_shorts(responses))
        append_events(shorts, event_dir)
        return shorts

    spark = responses.search_responses.sparkSession
    return run_concurrently(
        spark,
        write_events,
        partial(publish_table, find_unusable_responses(responses), rejects_dir),
    )[0]


@report
def collect_new_shorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the landed channel, search, duration and music responses into one upload event per new short."""
    responses = Responses(*read_tables(spark, data_dir, *Responses._fields))
    return collect_shorts(
        responses,
        output_path(spark, "events"),
        output_path(spark, "unusable-responses"),
    )
