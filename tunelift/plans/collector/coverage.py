"""Collector coverage and detection latency for new videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    parse_timestamp,
    utc_date,
)
from tunelift.operators.joins import lookup
from tunelift.operators.percentiles import percentile, ranked_histogram
from tunelift.records.responses import (
    MAX_SHORT_SECONDS,
    POLL_SECONDS,
    Responses,
    latest_responses,
    lengths,
    published_during_run,
    parse_recognitions,
    run_starts,
    sighted_videos,
    succeeded,
)
from tunelift.sources.tables import read_tables


def find_missed_uploads(
    search_responses: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Find new videos that polls returned but never as the first result, the only one the collector reads."""
    non_first_results = (
        search_responses.filter(succeeded())
        .withColumns(
            {
                "ids": F.col("items.id.videoId"),
                "times": F.col("items.snippet.publishedAt"),
            }
        )
        .filter("size(ids) > 1")
        .selectExpr(
            "poll_id",
            "run_id",
            "channel_id",
            "polled_at",
            "times",
            "posexplode(ids) AS (place, video_id)",
        )
        .filter("place > 0 AND video_id != ''")
        .withColumn("published_at", parse_timestamp(F.get("times", "place")))
    )
    candidates = (
        published_during_run(non_first_results, channel_responses)
        .groupBy("video_id")
        .agg(
            F.min_by("channel_id", "poll_id").alias("channel_id"),
            F.min("published_at").alias("published_at"),
            F.min("polled_at").alias("first_listed_at"),
            F.count_distinct("poll_id").alias("n_polls"),
        )
    )
    detected_videos = published_during_run(
        sighted_videos(search_responses), channel_responses
    )
    return candidates.join(
        detected_videos.select("video_id").distinct(), "video_id", "left_anti"
    )


@report
def missed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new videos that only ever appeared after a newer one in poll results, so they can be backfilled."""
    return find_missed_uploads(
        *read_tables(spark, data_dir, "search_responses", "channel_responses")
    )


def measure_latency(
    search_responses: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Compute exact per-channel percentiles of the seconds from a new video's publication to its first detection."""
    latencies = (
        published_during_run(sighted_videos(search_responses), channel_responses)
        .groupBy("channel_id", "video_id")
        .agg(
            (
                F.min(micros_between("published_at", "seen_at")) / MICROS_PER_SECOND
            ).alias("seconds")
        )
    )
    return (
        ranked_histogram(
            latencies,
            ["channel_id"],
            "seconds",
            n_prompt=F.count_if(F.col("seconds") <= POLL_SECONDS),
        )
        .groupBy("channel_id")
        .agg(
            F.sum("n_equal").alias("n_videos"),
            F.sum("n_prompt").alias("n_within_interval"),
            percentile("seconds", 0.5).alias("median_seconds"),
            percentile("seconds", 0.95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


@report
def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's latency between publishing a new video and a poll first detecting it."""
    return measure_latency(
        *read_tables(spark, data_dir, "search_responses", "channel_responses")
    )


def count_funnel_stages(responses: Responses) -> DataFrame:
    """Count videos at each funnel stage, grouped by date of first detection.

    The stages are seen, new, duration known and short. Shorts are also counted by music recognition outcome.
    """
    videos = (
        lookup(
            sighted_videos(responses.search_responses),
            run_starts(responses.channel_responses),
            ["run_id"],
            "left",
        )
        .groupBy("video_id")
        .agg(
            F.min("seen_at").alias("seen_at"),
            F.expr("bool_or(published_at > started_at) AS is_new"),
        )
        .join(latest_responses(lengths(responses.video_responses)), "video_id", "left")
        .join(
            latest_responses(parse_recognitions(responses.recognition_responses)),
            "video_id",
            "left",
        )
        .withColumn(
            "is_short",
            F.col("is_new") & (F.col("duration_seconds") <= MAX_SHORT_SECONDS),
        )
    )
    return videos.groupBy(utc_date("seen_at").alias("day")).agg(
        F.expr("count(*) AS n_seen"),
        F.expr("count_if(is_new) AS n_new"),
        F.expr("count_if(is_new AND duration_seconds IS NOT NULL) AS n_measured"),
        F.expr("count_if(is_short) AS n_short"),
        F.expr(
            "count_if(is_short AND coalesce(music_status, 'error') = 'error') AS n_to_retry"
        ),
        F.expr("count_if(is_short AND music_status = 'recognized') AS n_recognized"),
        F.expr("count_if(is_short AND music_status = 'none') AS n_no_music"),
    )


@report
def collector_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of the detected videos that pass each stage of the collector."""
    return count_funnel_stages(
        Responses(*read_tables(spark, data_dir, *Responses._fields))
    )
