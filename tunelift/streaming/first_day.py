"""Metrics for each short's first 24 hours, computed from the event and video statistics streams."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    floor_timestamp,
    micros_between,
)
from tunelift.operators.joins import find_hot_keys, lookup
from tunelift.operators.ordered import max_before, sum_before, with_running_aggregates
from tunelift.records.events import valid_events
from tunelift.sources.tables import stream_table
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.running import RunningJob, start_batches
from tunelift.streaming.touched import build_date_filter, read_affected_rows

_PUBLICATION_KEYS = ["video_id", "published_at"]
_MAX_AGGREGATES = {
    "max_views": "view_count",
    "max_likes": "like_count",
    "last_read_at": "read_at",
}


def summarize_first_day(
    publications_df: DataFrame, readings_df: DataFrame, hot_key_threshold: int = 8
) -> DataFrame:
    """For each ``video_id`` and ``published_at``, aggregate the video's distinct readings over the next 24 hours.

    Nearly all videos have one publication time, which is joined to their readings. For videos with more than
    ``hot_key_threshold`` publication times the join would fan out, so running aggregates are used instead.
    """
    metrics_df = readings_df.selectExpr(
        "video_id",
        "reading_id",
        "1L AS n_readings",
        *(f"{source} AS {name}" for name, source in _MAX_AGGREGATES.items()),
    )
    partial_aggregates_df = publications_df.withColumn("n_readings", F.lit(0))
    hot_keys_df = find_hot_keys(publications_df, ["video_id"], hot_key_threshold)
    if not hot_keys_df.isEmpty():
        hot_key_aggregates_df = _accumulate_halves(
            *(
                lookup(df, hot_keys_df, ["video_id"])
                for df in (publications_df, metrics_df)
            )
        )
        partial_aggregates_df = partial_aggregates_df.unionByName(
            hot_key_aggregates_df, allowMissingColumns=True
        )
        publications_df = lookup(
            publications_df, hot_keys_df, ["video_id"], "left_anti"
        )
    in_first_day = micros_between("published_at", "last_read_at").between(
        0, MICROS_PER_DAY
    )
    return (
        lookup(metrics_df, publications_df, ["video_id"])
        .filter(in_first_day)
        .unionByName(partial_aggregates_df, allowMissingColumns=True)
        .groupBy(*_PUBLICATION_KEYS)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *(F.max(name).alias(name) for name in _MAX_AGGREGATES),
        )
    )


def _accumulate_halves(publications_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return two partial aggregates per publication, splitting its first 24 hours at UTC midnight.

    Both are running aggregates ordered by distance from that midnight, which all publications of a day share.
    """

    def build_position(
        midnight: Column, is_after: bool, timestamp_micros: Column
    ) -> Column:
        distance = F.abs(timestamp_micros - midnight)
        return F.struct(
            midnight.alias("midnight"),
            F.lit(is_after).alias("is_after"),
            distance.alias("distance"),
        )

    def get_next_midnight(timestamp_column: str) -> Column:
        return (
            F.unix_micros(floor_timestamp(timestamp_column, SECONDS_PER_DAY))
            + MICROS_PER_DAY
        )

    read_micros, midnight = F.unix_micros("last_read_at"), get_next_midnight(
        "last_read_at"
    )
    reading_positions = F.array(
        build_position(midnight, False, read_micros),
        build_position(midnight - MICROS_PER_DAY, True, read_micros),
    )
    published_micros, midnight = F.unix_micros("published_at"), get_next_midnight(
        "published_at"
    )
    boundary_positions = F.array(
        build_position(midnight, False, published_micros),
        build_position(midnight, True, published_micros + MICROS_PER_DAY),
    )

    readings_df = metrics_df.select(
        "video_id", F.struct("*").alias("reading"), F.inline(reading_positions)
    )
    boundaries_df = publications_df.select("*", F.inline(boundary_positions))
    # Readings have a null published_at, so they sort before a window boundary at the same distance.
    # The "turn" hash breaks ties so that a timestamp with many readings can be split.
    timeline_df = readings_df.unionByName(
        boundaries_df, allowMissingColumns=True
    ).withColumn("turn", F.xxhash64("reading"))
    cumulative_df = with_running_aggregates(
        timeline_df,
        ["video_id", "midnight", "is_after"],
        ["distance", "published_at", "turn"],
        n_readings=sum_before("reading.n_readings"),
        **{name: max_before(f"reading.{name}") for name in _MAX_AGGREGATES},
    )
    return cumulative_df.filter("published_at IS NOT NULL").select(
        *_PUBLICATION_KEYS, "n_readings", *_MAX_AGGREGATES
    )


def open_first_days(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table maintained by ``start_first_day_metrics``."""
    return KeyedTable(spark, f"{job_dir}/first-days", ["published_at", "video_id"])


def start_first_day_metrics(
    messages: DataFrame,
    video_stats: DataFrame,
    job_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Maintain metrics for each publication's first 24 hours. Events and readings may arrive in any order.

    A stream-stream join would have to evict rows or hold both streams in its state store. Both are stored
    in tables instead, and each micro-batch rereads only its own videos within the affected date ranges.
    """
    results_table = open_first_days(messages.sparkSession, job_dir)
    readings_table = KeyedTable(
        messages.sparkSession,
        f"{job_dir}/readings",
        ["read_at", "video_id", "reading_id"],
    )
    valid_readings_df = video_stats.filter("view_count >= 0").select(
        *readings_table.key, "view_count", "like_count"
    )
    combined_df = (
        valid_events(messages)
        .select(*_PUBLICATION_KEYS)
        .unionByName(valid_readings_df, allowMissingColumns=True)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df, ExitStack() as cache_stack:
            new_readings_df = incoming_df.filter("read_at IS NOT NULL").drop(
                "published_at"
            )
            affected_df = incoming_df.select(*_PUBLICATION_KEYS).dropna()
            if results_table.exists():
                published_at_filter = build_date_filter(
                    "published_at", incoming_df, "read_at", before=1
                )
                existing_results_df = read_affected_rows(
                    results_table, published_at_filter, incoming_df, ["video_id"]
                )
                affected_df = cache_stack.enter_context(
                    cached(
                        affected_df.union(
                            existing_results_df.select(*_PUBLICATION_KEYS)
                        ).distinct()
                    )
                )
            read_at_filter = build_date_filter(
                "read_at", affected_df, "published_at", after=1
            )
            affected_readings_df = read_affected_rows(
                readings_table,
                read_at_filter,
                affected_df,
                ["video_id"],
                pending=new_readings_df,
            )
            readings_table.upsert(new_readings_df, batch_id)
            results_table.upsert(
                summarize_first_day(affected_df, affected_readings_df), batch_id
            )

    return start_batches(combined_df, process_batch, job_dir, interval)


@report
def stream_first_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event stream with live video statistics to compute metrics for each short's first 24 hours."""
    job_dir = output_path(spark, "first-day")
    streams = (
        stream_table(spark, data_dir, name) for name in ("upload_events", "video_stats")
    )
    start_first_day_metrics(*streams, job_dir).wait()
    return open_first_days(spark, job_dir).read()
