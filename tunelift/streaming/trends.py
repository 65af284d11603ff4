"""Streaming trends for channels, tracks and artists.

Counting distinct videos without dropping late events requires state for every video. That state is stored
in time-sorted tables with one row per video, and each batch reads only the days it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_timestamp,
    utc_date,
)
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import last_per_key, top_per_key
from tunelift.records.events import TRACK_KEYS, valid_events, filter_events_with_tracks
from tunelift.sources.tables import stream_table
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.versions import publish_table, read_published_table
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.running import RunningJob, start_batches
from tunelift.streaming.touched import build_date_filter, read_affected_rows

_DAILY_COUNTS = ("n_videos", "n_with_track")
_DAILY_MAX_AGGREGATES = {
    "max_subscribers": "total_subscribers",
    "last_published_at": "published_at",
}
_TRACK_COUNTS = {"n_videos": "video_id", "n_channels": "channel_id"}
_SLIDE_HOURS = 6
_SLIDE_SECONDS = _SLIDE_HOURS * SECONDS_PER_HOUR


def _open_channel_days(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir}/days", ["midnight", "channel_id"])


def read_channel_days(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the daily channel aggregates maintained by ``start_channel_trend``."""
    days = _open_channel_days(spark, job_dir).read()
    return days.select(
        "channel_id",
        utc_date("midnight").alias("day"),
        *_DAILY_COUNTS,
        *_DAILY_MAX_AGGREGATES,
    )


def start_channel_trend(
    messages: DataFrame, job_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain video counts (total and with a track) and maximum subscribers per channel and UTC publication date."""
    days = _open_channel_days(messages.sparkSession, job_dir)
    videos = KeyedTable(
        messages.sparkSession,
        f"{job_dir}/videos",
        [*days.key, "video_id"],
        newest_by=["has_track"],
    )
    max_exprs = [F.max(name).alias(name) for name in _DAILY_MAX_AGGREGATES]
    sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNTS]
    initial_counts = dict(
        zip(_DAILY_COUNTS, (F.lit(1), F.col("has_track").cast("int")))
    )

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*videos.key).agg(
                F.max("has_track").alias("has_track"), *max_exprs
            )
        ) as incoming:
            counts = incoming.withColumns(initial_counts)
            if videos.exists():
                date_filter = build_date_filter("midnight", incoming, "midnight")
                existing = read_affected_rows(
                    videos, date_filter, incoming, videos.key
                ).withColumnRenamed("has_track", "had_track")
                increments = F.expr("int(had_track IS NULL)"), F.expr(
                    "int(has_track AND had_track IS NOT TRUE)"
                )
                counts = incoming.join(existing, videos.key, "left").withColumns(
                    dict(zip(_DAILY_COUNTS, increments))
                )
                counts = counts.unionByName(
                    read_affected_rows(days, date_filter, incoming, days.key),
                    allowMissingColumns=True,
                )
            # Write totals first: on replay, either they are already committed or the videos still count as new.
            days.upsert(counts.groupBy(*days.key).agg(*sum_exprs, *max_exprs), batch_id)
            videos.upsert(incoming.drop(*_DAILY_MAX_AGGREGATES), batch_id)

    events = valid_events(messages).filter("channel_id IS NOT NULL")
    with_day = events.withColumn(
        "midnight", floor_timestamp("published_at", SECONDS_PER_DAY)
    )
    facts = with_day.selectExpr(
        *videos.key,
        "has_track",
        *(f"{source} AS {name}" for name, source in _DAILY_MAX_AGGREGATES.items()),
    )
    return start_batches(facts, aggregate_batch, job_dir, interval)


@report
def stream_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each channel's daily uploads, music usage and subscribers from the event stream."""
    job_dir = output_path(spark, "channel-trend")
    start_channel_trend(stream_table(spark, data_dir, "upload_events"), job_dir).wait()
    return read_channel_days(spark, job_dir)


def _count_per_span(track_uses: DataFrame) -> DataFrame:
    """Count each track's videos and channels per span of window starts, ``first`` to ``last`` in epoch seconds.

    A use counts only in windows that do not contain the same video's or channel's previous use of the track.
    Summing these counts therefore gives distinct counts without exploding each use into its four windows.
    """
    ids = track_uses.unpivot(
        ["slot", *TRACK_KEYS], list(_TRACK_COUNTS.values()), "kind", "id"
    ).dropna(subset="id")
    previous_slot = F.get("slots", F.col("turn") - 1)
    return (
        ids.groupBy(*TRACK_KEYS, "kind", "id")
        .agg(F.sort_array(F.collect_set(F.unix_seconds("slot"))).alias("slots"))
        .select("*", F.posexplode("slots").alias("turn", "last"))
        .withColumn(
            "first",
            F.greatest(previous_slot, F.col("last") - SECONDS_PER_DAY) + _SLIDE_SECONDS,
        )
        .groupBy(*TRACK_KEYS, "first", "last")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in _TRACK_COUNTS.items()
            )
        )
    )


def _sum_per_window(spans: DataFrame) -> DataFrame:
    """Sum each track's counts per ``window_start``. Spans are shuffled by week before being exploded into windows."""

    def to_epoch_week(column: str) -> Column:
        return F.floor(F.col(column) / (7 * SECONDS_PER_DAY))

    # Without an explicit partition count, Spark would coalesce partitions based on their size before the explode.
    n_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        spans.withColumn(
            "week", F.explode(F.sequence(to_epoch_week("first"), to_epoch_week("last")))
        )
        .repartition(n_partitions, *TRACK_KEYS, "week")
        .withColumn(
            "start", F.explode(F.sequence("first", "last", F.lit(_SLIDE_SECONDS)))
        )
        .filter(to_epoch_week("start") == F.col("week"))
        .groupBy(
            *TRACK_KEYS, "week", F.timestamp_seconds("start").alias("window_start")
        )
        .agg(*(F.sum(name).alias(name) for name in _TRACK_COUNTS))
        .drop("week")
    )


def open_trending_tracks(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table maintained by ``start_trending_tracks``."""
    return KeyedTable(spark, f"{job_dir}/leaders", ["window_start", "position"])


def start_trending_tracks(
    messages: DataFrame, job_dir: str, interval: str | None = None, n: int = 10
) -> RunningJob:
    """Maintain the top ``n`` tracks by video count over 24-hour windows that slide every six hours.

    Counts never decrease, so a window's new top tracks are among its previous top tracks and those just updated.
    """
    table = open_trending_tracks(messages.sparkSession, job_dir)
    track_uses = KeyedTable(
        messages.sparkSession,
        f"{job_dir}/uses",
        ["slot", *TRACK_KEYS, "video_id", "channel_id"],
    )
    dedup_keys = ["window_start", *TRACK_KEYS]

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start",
            F.window("slot", "24 hours", f"{_SLIDE_HOURS} hours")["start"],
        )

    def get_top_tracks(tracks: DataFrame) -> DataFrame:
        ranked = top_per_key(
            tracks, ["window_start"], [F.desc("n_videos"), *TRACK_KEYS], n
        )
        return ranked.select(
            "window_start", "position", *TRACK_KEYS, "n_videos", "n_channels"
        )

    def rank_affected_tracks(incoming: DataFrame) -> DataFrame:
        date_filter = build_date_filter("slot", incoming, "slot", before=1, after=1)
        counts = _sum_per_window(
            _count_per_span(
                read_affected_rows(
                    track_uses, date_filter, incoming, TRACK_KEYS, pending=incoming
                )
            )
        )
        # Exclude windows that the batch does not affect, as they may have been only partially read.
        return lookup(
            get_top_tracks(counts),
            assign_windows(incoming).select("window_start").distinct(),
            ["window_start"],
        )

    def update_top_tracks(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as incoming:
            candidates = rank_affected_tracks(incoming)
            track_uses.upsert(incoming, batch_id)
            if table.exists():
                date_filter = build_date_filter(
                    "window_start", incoming, "slot", before=1
                )
                existing = read_affected_rows(
                    table, date_filter, assign_windows(incoming), ["window_start"]
                )
                candidates = get_top_tracks(
                    last_per_key(
                        candidates.unionByName(existing),
                        dedup_keys,
                        ["n_videos", "n_channels"],
                    )
                )
            table.upsert(candidates, batch_id)

    slot = floor_timestamp("published_at", _SLIDE_HOURS * SECONDS_PER_HOUR)
    facts = (
        filter_events_with_tracks(valid_events(messages))
        .withColumn("slot", slot)
        .select(*track_uses.key)
    )
    return start_batches(facts, update_top_tracks, job_dir, interval)


@report
def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live top ten of the tracks most used in shorts over the last 24 hours."""
    job_dir = output_path(spark, "trending-tracks")
    start_trending_tracks(
        stream_table(spark, data_dir, "upload_events"), job_dir
    ).wait()
    return open_trending_tracks(spark, job_dir).read()


def start_frequent_artists(
    messages: DataFrame, job_dir: str, interval: str | None = None, share: float = 0.01
) -> RunningJob:
    """Publish artists that appear in at least ``share`` of the events with a track to ``<job_dir>/artists``.

    The only state is one frequent-items sketch, sized to keep the frequency error below
    ``share / 20``. Artists just below ``share`` may also be reported.
    """
    n_counters = round(100 / share)
    sketch = filter_events_with_tracks(valid_events(messages)).agg(
        F.expr(
            f"approx_top_k(track_artist, {round(2 / share)}, {n_counters}) AS heavy"
        ),
        F.count("*").alias("n_events"),
    )
    artists = sketch.select(F.inline("heavy"), "n_events").toDF(
        "artist", "approx_count", "n_events"
    )
    frequent = artists.filter(F.col("approx_count") >= 0.9 * share * F.col("n_events"))
    return start_batches(
        frequent,
        lambda batch, _: publish_table(batch, f"{job_dir}/artists"),
        job_dir,
        interval,
    )


@report
def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent artists in the event stream using bounded memory."""
    job_dir = output_path(spark, "frequent-artists")
    start_frequent_artists(
        stream_table(spark, data_dir, "upload_events"), job_dir
    ).wait()
    return read_published_table(spark, f"{job_dir}/artists")
