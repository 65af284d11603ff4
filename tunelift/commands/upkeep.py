"""Batch and streaming commands for table maintenance."""

from pyspark.sql import SparkSession

from tunelift.commands.addresses import index_at, open_response_streams
from tunelift.jobs.channel_names import merge_lookups
from tunelift.jobs.chart_history import (
    upsert_chart_updates,
    open_chart_history,
    open_line_quarantine,
    initialize_history,
)
from tunelift.jobs.chart_refresh import refresh_by_header
from tunelift.jobs.chart_snapshot import describe_rejected_files, read_snapshot
from tunelift.jobs.reclassification import reclassify_scores
from tunelift.records.charts import FILE_KEYS, distinct_titles
from tunelift.sources.files import read_chart_lines
from tunelift.sources.tables import read_table, read_tables, stream_table
from tunelift.storage.index import open_index
from tunelift.streaming.collector import (
    MUSIC_TIMEOUT_SECONDS,
    start_event_collector,
    start_latest_uploads,
)
from tunelift.streaming.dedup import start_upload_dedup
from tunelift.streaming.first_day import start_first_day_metrics
from tunelift.streaming.fresh_chart import start_classifying
from tunelift.streaming.milestones import start_milestones
from tunelift.streaming.quarantine import start_screening
from tunelift.streaming.running import DEFAULT_INTERVAL
from tunelift.streaming.sessions import start_sessions
from tunelift.streaming.trends import (
    start_channel_trend,
    start_frequent_artists,
    start_trending_tracks,
)

# Maps each streaming output table to the function that starts its job, followed by its input tables.
MONITORS = {
    "channel-trend": (start_channel_trend, "upload_events"),
    "first-day": (start_first_day_metrics, "upload_events", "video_stats"),
    "frequent-artists": (start_frequent_artists, "upload_events"),
    "fresh-chart": (
        start_classifying,
        "upload_events",
        "chart_updates",
        "chart_entries",
        "markets",
    ),
    "latest-uploads": (start_latest_uploads, "search_responses"),
    "milestones": (start_milestones, "video_stats"),
    "quarantine": (start_screening, "upload_events"),
    "sessions": (start_sessions, "search_responses"),
    "trending-tracks": (start_trending_tracks, "upload_events"),
    "unique-uploads": (start_upload_dedup, "upload_events"),
}
_STATIC_TABLES = ("chart_entries", "markets")


def refresh_chart(
    spark: SparkSession, csv: str, data: str, snapshot: str, job: str
) -> None:
    """Refresh the snapshot from the downloaded chart and delivered CSV files; fail if the latest file is rejected."""
    chart_entries, markets = read_tables(spark, data, "chart_entries", "markets")
    file_results = refresh_by_header(
        read_chart_lines(spark, csv), chart_entries, markets, snapshot, job
    )
    if rejection := describe_rejected_files(
        file_results.orderBy(FILE_KEYS, ascending=False).limit(1)
    ):
        raise ValueError(f"the snapshot was not renewed from {rejection}")


def merge_charts(spark: SparkSession, data: str, job: str) -> None:
    """Upsert chart updates into <job>/history, initializing it from the downloaded chart if needed."""
    history = open_chart_history(spark, f"{job}/history")
    initialize_history(history, read_table(spark, data, "chart_entries"))
    upsert_chart_updates(
        history,
        read_table(spark, data, "chart_updates"),
        open_line_quarantine(spark, f"{job}/rejected"),
    )


def merge_channels(spark: SparkSession, data: str, job: str) -> None:
    """Merge channel lookups into <job>/versions, which tracks the validity periods of each channel name."""
    merge_lookups(read_table(spark, data, "channel_responses"), job)


def reclassify(spark: SparkSession, snapshot: str, index: str) -> None:
    """Update the music category and selected predictions of indexed uploads using the current snapshot."""
    reclassify_scores(
        index_at(spark, index), distinct_titles(read_snapshot(spark, snapshot))
    )


def compact(spark: SparkSession, index: str) -> None:
    """Compact an index table so that reads become a plain scan, and print the directories no longer in use."""
    table = open_index(spark, index)
    table.compact()
    for folder in table.unused_folders():
        print(folder)


def watch(
    spark: SparkSession,
    responses: str,
    job: str,
    events: str | None = None,
    patience: int = MUSIC_TIMEOUT_SECONDS,
    every: str | None = DEFAULT_INTERVAL,
) -> None:
    """Stream the raw responses and append an event for each new short, by default to <job>/events."""
    start_event_collector(
        open_response_streams(spark, responses),
        events or f"{job}/events",
        job,
        every,
        patience,
    ).wait()


def monitor(
    spark: SparkSession,
    table: str,
    data: str,
    job: str,
    every: str | None = DEFAULT_INTERVAL,
) -> None:
    """Keep a streaming output table up to date as new files arrive in its input tables."""
    start_job, *input_names = MONITORS[table]
    inputs = (
        (read_table if name in _STATIC_TABLES else stream_table)(spark, data, name)
        for name in input_names
    )
    start_job(*inputs, job, every).wait()


COMMANDS = (
    refresh_chart,
    merge_charts,
    merge_channels,
    reclassify,
    compact,
    watch,
    monitor,
)
