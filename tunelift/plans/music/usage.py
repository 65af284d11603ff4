"""Track usage in shorts over time, and video performance per track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import interactions, zero_if_null
from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import utc_date
from tunelift.operators.percentiles import percentile, ranked_histogram
from tunelift.records.charts import get_market_chart_entries
from tunelift.records.events import TRACK_KEYS, uploads, filter_events_with_tracks
from tunelift.records.readings import latest_readings
from tunelift.sources.tables import read_tables
from tunelift.storage.workspace import checkpointed


def count_uses_around_entry(
    videos: DataFrame, market_entries: DataFrame, days: int = 7
) -> DataFrame:
    """Count each title's uses in the ``days`` before its first chart entry and the ``days`` starting on that date.

    A title is included only if the chart data covers both periods.
    """
    chart_date_ranges = checkpointed(
        market_entries.withColumn("title", normalize_nfc("name"))
        .groupBy("title")
        .agg(
            F.min("snapshot_date").alias("entry_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    entry_date_bounds = chart_date_ranges.agg(
        F.date_add(F.min("entry_date"), days), F.date_sub(F.max("last_date"), days - 1)
    ).first()
    eligible_titles = chart_date_ranges.filter(
        F.isnotnull("title") & F.col("entry_date").between(*entry_date_bounds)
    )
    day = utc_date("published_at").alias("day")
    daily_uses = (
        filter_events_with_tracks(videos)
        .groupBy(F.col("track_title").alias("title"), day)
        .count()
    )
    lead_days = F.datediff("entry_date", "day")
    return (
        eligible_titles.join(daily_uses, "title", "left")
        .groupBy("title", "entry_date")
        .agg(
            zero_if_null(
                F.sum(F.when(lead_days.between(1, days), F.col("count")))
            ).alias("uses_before"),
            zero_if_null(
                F.sum(F.when(lead_days.between(1 - days, 0), F.col("count")))
            ).alias("uses_after"),
            F.max(lead_days).alias("lead_days"),
        )
    )


@report
def chart_entry_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's usage in shorts before and after it first charts."""
    upload_events, chart_entries, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    return count_uses_around_entry(
        uploads(upload_events), get_market_chart_entries(chart_entries, markets)
    )


def summarize_tracks(videos: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Aggregate uploads, channels, views and engagement per track, using each video's latest reading."""
    track_uploads = checkpointed(
        filter_events_with_tracks(videos)
        .join(latest_readings(video_stats), "video_id", "left")
        .select(
            *TRACK_KEYS,
            "channel_id",
            "published_at",
            "view_count",
            interactions("like_count", "comment_count").alias("acts"),
        )
    )
    totals = track_uploads.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("n_uploads"),
        F.count_distinct("channel_id").alias("n_channels"),
        F.min("published_at").alias("first_used_at"),
        F.count("view_count").alias("n_measured"),
        zero_if_null(F.sum("view_count")).alias("total_views"),
    )
    performance_stats = (
        ranked_histogram(
            track_uploads,
            TRACK_KEYS,
            "view_count",
            acts=F.sum("acts"),
            n_rated=F.count("acts"),
        )
        .groupBy(*TRACK_KEYS)
        .agg(
            percentile("view_count", 0.5).alias("median_views"),
            F.expr(
                "try_divide(sum(acts), sum(double(view_count) * n_rated)) AS engagement_rate"
            ),
        )
    )
    return totals.join(performance_stats, TRACK_KEYS, "left")


@report
def track_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage, views and engagement for every recognized track."""
    upload_events, video_stats = read_tables(
        spark, data_dir, "upload_events", "video_stats"
    )
    return summarize_tracks(uploads(upload_events), video_stats)
