"""Sessionize polls to find the periods when each channel was actively monitored.

Spark's ``session_window`` either drops late rows or re-emits every session with each batch.
Instead, sessions are stored with one row per session and run, and each batch is merged into the
affected ones. A late poll can then extend a session or merge two, regardless of their age. Poll IDs
are stored by time, so deduplicating a batch only scans the days it covers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import (
    MICROS_PER_SECOND,
    floor_timestamp,
    timestamp_from_micros,
    micros_between,
)
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key
from tunelift.records.responses import succeeded
from tunelift.sources.tables import stream_table
from tunelift.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.running import RunningJob, start_batches
from tunelift.streaming.touched import build_date_filter, read_affected_rows

SESSION_GAP_SECONDS = 300

_SESSION_KEYS = ["channel_id", "session_start", "session_end"]


def _open_session_runs(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{job_dir}/session-runs", ["session_end", "channel_id", "run_id"]
    )


def _poll_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_polls", "n_failed")]


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into full sessions and sum their poll counts per run.

    Partial sessions that start in the same five-minute slot belong to the same session, so the window
    processes at most one row per channel and slot.
    """
    with_slot = partial_sessions.withColumn(
        "slot", floor_timestamp("session_start", SESSION_GAP_SECONDS)
    )
    slots = with_slot.groupBy("channel_id", "slot").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    slot_window = Window.partitionBy("channel_id").orderBy("slot")
    gap = micros_between(
        F.max("last").over(slot_window.rowsBetween(Window.unboundedPreceding, -1)),
        "first",
    )
    bounds = (
        slots.withColumn(
            "opens_at",
            F.when(gap <= SESSION_GAP_SECONDS * MICROS_PER_SECOND, None).otherwise(
                F.col("first")
            ),
        )
        .withColumn("session_start", F.max("opens_at").over(slot_window))
        .withColumn(
            "session_end",
            F.max("last").over(Window.partitionBy("channel_id", "session_start")),
        )
        .select(*_SESSION_KEYS, "slot")
    )
    sessionized = lookup(
        with_slot.drop("session_start", "session_end"), bounds, ["channel_id", "slot"]
    )
    return sessionized.groupBy(*_SESSION_KEYS, "run_id").agg(*_poll_totals())


def start_sessions(
    search_responses: DataFrame, job_dir: str, interval: str | None = None
) -> RunningJob:
    """Sessionize each channel's polls across all runs, splitting at gaps of more than five minutes."""
    table = _open_session_runs(search_responses.sparkSession, job_dir)
    seen_polls = KeyedTable(
        search_responses.sparkSession, f"{job_dir}/polls", ["polled_at", "poll_id"]
    )
    polls = search_responses.select(
        "poll_id", "channel_id", "run_id", "polled_at", succeeded().alias("succeeded")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        new_polls = batch.distinct()
        if seen_polls.exists():
            duplicates = read_affected_rows(
                seen_polls,
                build_date_filter("polled_at", batch, "polled_at"),
                batch,
                ["poll_id"],
            )
            new_polls = new_polls.join(duplicates, "poll_id", "left_anti")
        with cached(new_polls), cached(
            _build_partial_sessions(new_polls)
        ) as new_sessions:
            affected = (
                _read_adjacent_sessions(table, new_sessions)
                if table.exists()
                else new_sessions.limit(0)
            )
            merged = merge_partial_sessions(
                new_sessions.unionByName(affected)
            ).withColumn(TOMBSTONE_COLUMN, F.lit(False))
            tombstones = affected.withColumn(TOMBSTONE_COLUMN, F.lit(True))
            # Write sessions first: on replay, either they are already committed or the polls still count as new.
            table.upsert(
                first_per_key(
                    merged.unionByName(tombstones), table.key, [TOMBSTONE_COLUMN]
                ),
                batch_id,
            )
            seen_polls.upsert(new_polls.select(*seen_polls.key), batch_id)

    return start_batches(polls, merge_batch, job_dir, interval)


def _build_partial_sessions(polls: DataFrame) -> DataFrame:
    """Aggregate polls per channel, run and five-minute slot."""
    sessions = polls.groupBy(
        "channel_id",
        "run_id",
        floor_timestamp("polled_at", SESSION_GAP_SECONDS).alias("slot"),
    ).agg(
        F.min("polled_at").alias("session_start"),
        F.max("polled_at").alias("session_end"),
        F.count("*").alias("n_polls"),
        F.count_if(~F.col("succeeded")).alias("n_failed"),
    )
    return sessions.drop("slot")


def _read_adjacent_sessions(
    table: KeyedTable, partial_sessions: DataFrame
) -> DataFrame:
    """Read stored sessions within five minutes of the time range of their channel's new partial sessions."""
    gap_micros = SESSION_GAP_SECONDS * MICROS_PER_SECOND
    ranges = partial_sessions.groupBy("channel_id").agg(
        (F.min(F.unix_micros("session_start")) - gap_micros).alias("since"),
        (F.max(F.unix_micros("session_end")) + gap_micros).alias("until"),
    )
    may_overlap = F.col("session_end") >= timestamp_from_micros(
        ranges.agg(F.min("since")).first()[0]
    )
    candidates = table.read(
        lambda df: lookup(df.filter(may_overlap), ranges, ["channel_id"]).filter(
            "unix_micros(session_end) >= since"
        )
    )
    return candidates.filter("unix_micros(session_start) <= until").drop(
        "since", "until"
    )


def read_sessions(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one row per stored session, with counts of polls, failed polls and runs."""
    runs = _open_session_runs(spark, job_dir).read()
    return runs.groupBy(*_SESSION_KEYS).agg(
        *_poll_totals(), F.count("*").alias("n_runs")
    )


@report
def stream_monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods when each channel was monitored, across restarts and overlapping runs."""
    job_dir = output_path(spark, "sessions")
    start_sessions(stream_table(spark, data_dir, "search_responses"), job_dir).wait()
    return read_sessions(spark, job_dir)
