"""Streaming jobs for the collector and for each channel's latest upload.

The four response types may arrive in any order. Three queries are chained through staging directories,
and each tolerates duplicate rows:

1. The sightings query finds new videos in the polls, buffering sightings until their run's channel lookup arrives.
2. The enrichment query keeps one state row per video, with the best response of each type so far.
3. The event query appends one event per short, the first time its record is complete.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelift.catalog import report
from tunelift.functions.times import format_timestamp
from tunelift.jobs.collector import event_json
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key
from tunelift.records.responses import (
    MAX_SHORT_SECONDS,
    Responses,
    channel_attribute_columns,
    with_first_listed_video,
    first_sightings,
    is_good,
    lengths,
    parse_recognitions,
    sightings,
)
from tunelift.sources.schemas import TRACK_FIELDS
from tunelift.sources.tables import stream_table
from tunelift.storage import folders
from tunelift.storage.batches import append_idempotently
from tunelift.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.running import (
    DEFAULT_INTERVAL,
    RunningJob,
    start_batches,
    start_chain,
    start_timer,
)
from tunelift.streaming.touched import read_affected_rows

# How long to wait for a music recognition response before emitting a short's event.
MUSIC_TIMEOUT_SECONDS = 600

_SIGHTING_COLUMNS = [
    "run_id",
    "video_id",
    "published_at",
    "poll_id",
    "polled_channel_id",
    "title",
    "description",
]
_IS_SHORT_SQL = f"duration_seconds <= {MAX_SHORT_SECONDS}"
_SIGHTING_SCHEMA = """
    poll_id bigint, published_at timestamp, polled_channel_id string, title string, description string,
    channel_id string, channel_name string, total_subscribers bigint, total_views bigint
"""
# Schemas of the staging directories that connect the queries.
_STAGING_SCHEMAS = {
    "sightings": f"video_id string, seen struct<{_SIGHTING_SCHEMA}>",
    "overdue": "video_id string, is_overdue boolean",
    "complete": "video_id string, event string",
}


def _open_videos(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir}/videos", ["video_id"])


def _open_pending(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{job_dir}/pending", _SIGHTING_COLUMNS[:3], newest_by=["earliness"]
    )


def read_shorts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the new shorts found so far. ``music_status`` is ``pending`` until a recognition response arrives."""
    return (
        _open_videos(spark, job_dir).read().filter(_IS_SHORT_SQL).drop("waiting_since")
    )


def read_waiting(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the unresolved candidates for new shorts, with a ``state`` of awaiting_length or awaiting_lookup."""
    videos_df = _open_videos(spark, job_dir).read()
    awaiting_lookup_df = (
        _open_pending(spark, job_dir)
        .read()
        .select("video_id")
        .distinct()
        .join(videos_df, "video_id", "left_anti")
    )
    awaiting_length_df = videos_df.filter("duration_seconds IS NULL").select(
        "video_id", F.lit("awaiting_length").alias("state")
    )
    return awaiting_length_df.union(
        awaiting_lookup_df.withColumn("state", F.lit("awaiting_lookup"))
    )


def start_collector(
    responses: Responses, job_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> RunningJob:
    """Maintain the tables behind ``read_shorts`` and ``read_waiting`` from the four response streams."""
    steps = (
        partial(start_query, responses, job_dir, interval)
        for start_query in (_start_sightings_query, _start_enrichment_query)
    )
    return start_chain(interval, *steps)


def start_event_collector(
    responses: Responses,
    event_dir: str,
    job_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
    patience: int = MUSIC_TIMEOUT_SECONDS,
) -> RunningJob:
    """Run ``start_collector`` and append one immutable JSON line per short to ``event_dir``.

    Music recognition times out after about ``patience`` seconds or, without an ``interval``, at the end of the input.
    """
    spark = responses.search_responses.sparkSession

    def start_timeout_check() -> RunningJob:
        if interval is None:
            _mark_overdue(spark, job_dir, 0)
            return _start_enrichment_query(responses, job_dir, None)
        check_timeouts = partial(_mark_overdue, spark, job_dir, patience)
        return start_timer(
            spark,
            check_timeouts,
            f"{job_dir}/checkpoint-overdue",
            f"{max(patience // 4, 1)} seconds",
        )

    def append_events(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(batch_df.select("event"), event_dir, batch_id, "text")

    deduplicated_df = _read_staging_stream(spark, job_dir, "complete").dropDuplicates(
        ["video_id"]
    )
    start_event_query = partial(
        start_batches,
        deduplicated_df,
        append_events,
        job_dir,
        interval,
        "checkpoint-events",
    )
    return start_chain(
        interval,
        partial(start_collector, responses, job_dir, interval),
        start_timeout_check,
        start_event_query,
    )


def _append_to_staging(df: DataFrame, job_dir: str, name: str) -> None:
    df.hint("rebalance").write.mode("append").parquet(f"{job_dir}/{name}")


def _read_staging_stream(spark: SparkSession, job_dir: str, name: str) -> DataFrame:
    folders.make_folder(spark, f"{job_dir}/{name}")
    return spark.readStream.schema(_STAGING_SCHEMAS[name]).parquet(f"{job_dir}/{name}")


def _start_sightings_query(
    responses: Responses, job_dir: str, interval: str | None
) -> RunningJob:
    spark = responses.search_responses.sparkSession
    runs_table = KeyedTable(spark, f"{job_dir}/runs", ["run_id"])
    pending_table = _open_pending(spark, job_dir)
    search_results_df = with_first_listed_video(
        responses.search_responses
    ).withColumnRenamed("channel_id", "polled_channel_id")
    polls_df = search_results_df.select(*_SIGHTING_COLUMNS, "http_status")
    run_struct = F.struct(
        is_good().alias("is_good"),
        "started_at",
        "channel_id",
        *channel_attribute_columns(),
    )
    lookups_df = responses.channel_responses.select("run_id", run_struct.alias("run"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lookups_df = (
            batch_df.filter("run IS NOT NULL")
            .select("run_id", "run")
            .dropDuplicates(["run_id"])
        )
        sightings_df = first_sightings(batch_df.select(*polls_df.columns))
        with cached(
            sightings_df.unionByName(new_lookups_df, allowMissingColumns=True)
        ) as incoming_df:
            new_lookups_df, sightings_df = incoming_df.filter(
                "run IS NOT NULL"
            ), incoming_df.filter("run IS NULL").select(*_SIGHTING_COLUMNS)
            runs_table.upsert(new_lookups_df.select("run_id", "run.*"), batch_id)
            in_run_range = F.col("run_id").between(
                *incoming_df.agg(F.min("run_id"), F.max("run_id")).first()
            )
            resolved_df = (
                read_affected_rows(
                    pending_table, in_run_range, new_lookups_df, ["run_id"]
                )
                if pending_table.exists()
                else sightings_df.limit(0)
            )
            candidates_df = sightings_df.union(resolved_df.select(*_SIGHTING_COLUMNS))
            joined_df = lookup(
                candidates_df,
                read_affected_rows(runs_table, in_run_range, incoming_df, ["run_id"]),
                ["run_id"],
                "left",
            )

            new_videos_df = first_per_key(
                joined_df.filter("is_good AND published_at > started_at"),
                ["video_id"],
                ["poll_id"],
            )
            sighting_struct = F.struct(*StructType.fromDDL(_SIGHTING_SCHEMA).names)
            _append_to_staging(
                new_videos_df.fillna(0).select(
                    "video_id", sighting_struct.alias("seen")
                ),
                job_dir,
                "sightings",
            )

            unmatched_df = first_per_key(
                joined_df.filter("is_good IS NULL"), pending_table.key, ["poll_id"]
            )
            changes = (
                df.select(
                    *_SIGHTING_COLUMNS,
                    (-F.col("poll_id")).alias("earliness"),
                    F.lit(is_deleted).alias(TOMBSTONE_COLUMN),
                )
                for df, is_deleted in ((unmatched_df, False), (resolved_df, True))
            )
            pending_table.upsert(reduce(DataFrame.union, changes), batch_id)

    combined_df = polls_df.unionByName(lookups_df, allowMissingColumns=True)
    return start_batches(
        combined_df, process_batch, job_dir, interval, "checkpoint-sightings"
    )


def _start_enrichment_query(
    responses: Responses, job_dir: str, interval: str | None
) -> RunningJob:
    """Union and aggregate the streams by video instead of joining, so a retry can always replace an earlier response."""
    spark = responses.search_responses.sparkSession
    track_columns = (f"track_{name}" for name in TRACK_FIELDS)
    duration_struct = F.struct("response_id", "duration_seconds").alias("measured")
    recognition_struct = F.struct("response_id", "music_status", *track_columns).alias(
        "heard"
    )
    streams = (
        _read_staging_stream(spark, job_dir, "sightings"),
        _read_staging_stream(spark, job_dir, "overdue"),
        lengths(responses.video_responses).select("video_id", duration_struct),
        parse_recognitions(responses.recognition_responses).select(
            "video_id", recognition_struct
        ),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    ).withColumn("now", F.now())
    videos_df = combined_df.groupBy("video_id").agg(
        F.min("seen").alias("seen"),
        *(F.max(name).alias(name) for name in ("measured", "heard", "is_overdue")),
        F.greatest(
            *(
                F.min(F.when(F.isnotnull(name), F.col("now")))
                for name in ("seen", "measured")
            )
        ).alias("since"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        waiting_since = (
            "IF(heard IS NULL AND is_overdue IS NULL, since, NULL) AS waiting_since"
        )
        flattened_df = batch_df.selectExpr(
            "video_id", "seen.*", "measured.duration_seconds", "heard.*", waiting_since
        )
        with cached(flattened_df.fillna("pending", "music_status")) as changed_df:
            complete_df = changed_df.filter(
                f"{_IS_SHORT_SQL} AND waiting_since IS NULL"
            )
            formatted_df = complete_df.withColumn(
                "published_at", format_timestamp("published_at")
            )
            _append_to_staging(
                formatted_df.select("video_id", event_json().alias("event")),
                job_dir,
                "complete",
            )
            value_columns = (
                "published_at",
                "duration_seconds",
                "music_status",
                "track_title",
                "waiting_since",
            )
            updates_df = changed_df.selectExpr(
                "video_id", "polled_channel_id AS channel_id", *value_columns
            )
            _open_videos(spark, job_dir).upsert(updates_df, batch_id)

    return start_batches(
        videos_df.filter("seen IS NOT NULL"), write_batch, job_dir, interval
    )


def _mark_overdue(spark: SparkSession, job_dir: str, patience: int) -> None:
    """Stage overdue flags for the enrichment query, one per short whose music recognition has timed out."""
    videos_table = _open_videos(spark, job_dir)
    if not videos_table.exists():
        return
    is_overdue = F.expr(
        f"{_IS_SHORT_SQL} AND waiting_since <= now() - INTERVAL {patience} SECONDS"
    )
    candidates_df = videos_table.read(
        lambda df: df.join(
            df.filter(is_overdue).select("video_id"), "video_id", "left_semi"
        )
    )
    with cached(
        candidates_df.filter(is_overdue).select(
            "video_id", F.lit(True).alias("is_overdue")
        )
    ) as overdue_df:
        if not overdue_df.isEmpty():
            _append_to_staging(overdue_df, job_dir, "overdue")


@report
def collect_shorts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match polls with duration and music responses as they arrive, and maintain a table of new shorts."""
    job_dir = output_path(spark, "collector")
    streams = Responses(
        *(stream_table(spark, data_dir, name) for name in Responses._fields)
    )
    start_collector(streams, job_dir, interval=None).wait()
    return read_shorts(spark, job_dir)


def open_latest_uploads(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table maintained by ``start_latest_uploads``."""
    return KeyedTable(spark, f"{job_dir}/channels", ["channel_id"])


def latest_uploads(search_responses: DataFrame) -> DataFrame:
    """Return each channel's latest published video and when any of its videos was last seen. Batch or streaming."""
    latest_upload = F.max(
        F.struct("published_at", "poll_id", "video_id", "title")
    ).alias("newest")
    channels_df = (
        sightings(search_responses)
        .groupBy("channel_id")
        .agg(latest_upload, F.max("polled_at").alias("last_seen_at"))
    )
    return channels_df.select(
        "channel_id",
        "newest.video_id",
        "newest.title",
        "newest.published_at",
        "newest.poll_id",
        "last_seen_at",
    )


def start_latest_uploads(
    search_responses: DataFrame, job_dir: str, interval: str | None = None
) -> RunningJob:
    """Upsert one row per channel. Late polls and polls that return an older video never overwrite a newer video."""
    table = open_latest_uploads(search_responses.sparkSession, job_dir)
    return start_batches(
        latest_uploads(search_responses), table.upsert, job_dir, interval
    )


@report
def stream_latest_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each channel's latest video up to date from the stream of polls."""
    job_dir = output_path(spark, "latest-uploads")
    start_latest_uploads(
        stream_table(spark, data_dir, "search_responses"), job_dir
    ).wait()
    return open_latest_uploads(spark, job_dir).read()
