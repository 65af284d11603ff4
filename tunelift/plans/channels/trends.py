"""Daily and weekly channel trends.

Rows are aggregated to one per channel and period before applying any window partitioned by channel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import utc_date, week_start
from tunelift.records.events import uploads
from tunelift.records.readings import latest_readings
from tunelift.records.responses import channel_lookups
from tunelift.sources.tables import read_table, read_tables


def summarize_channel_days(videos: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Aggregate uploads and their latest view counts by channel and publication date, with rolling 7-day totals."""
    daily_stats = (
        videos.filter("channel_id IS NOT NULL")
        .join(latest_readings(video_stats), "video_id", "left")
        .groupBy("channel_id", utc_date("published_at").alias("day"))
        .agg(
            F.count("*").alias("n_uploads"),
            F.count_if("has_track").alias("n_with_track"),
            F.count("view_count").alias("n_measured"),
            zero_if_null(F.sum("view_count")).alias("views"),
            F.avg("view_count").alias("avg_views"),
        )
    )
    window_7d = Window.partitionBy("channel_id").orderBy("day_no").rangeBetween(-6, 0)
    rolling_totals = {
        "uploads_7d": F.sum("n_uploads").over(window_7d),
        "views_7d": F.sum("views").over(window_7d),
    }
    return (
        daily_stats.withColumn("day_no", F.unix_date("day"))
        .withColumns(rolling_totals)
        .drop("day_no")
    )


@report
def channel_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily uploads, music usage, views and rolling 7-day totals."""
    messages, video_stats = read_tables(spark, data_dir, "upload_events", "video_stats")
    return summarize_channel_days(uploads(messages), video_stats)


def summarize_channel_weeks(channel_responses: DataFrame) -> DataFrame:
    """Return the latest lookup per channel and week, with changes since the previous week that has a lookup."""
    channel_stats = F.expr(
        "struct(channel_name, total_subscribers AS subscribers, total_views)"
    )
    weekly_stats = (
        channel_lookups(channel_responses)
        .groupBy("channel_id", week_start(utc_date("started_at")).alias("week_start"))
        .agg(
            F.count("*").alias("n_lookups"),
            F.max_by(channel_stats, F.struct("started_at", "run_id")).alias("facts"),
        )
        .select("channel_id", "week_start", "n_lookups", "facts.*")
    )
    channel_window = Window.partitionBy("channel_id").orderBy("week_start")
    return weekly_stats.withColumns(
        {
            "weeks_since": (
                F.datediff("week_start", F.lag("week_start").over(channel_window)) / 7
            ).cast("int"),
            "subscriber_change": F.col("subscribers")
            - F.lag("subscribers").over(channel_window),
            "view_change": F.col("total_views")
            - F.lag("total_views").over(channel_window),
        }
    )


@report
def channel_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's subscribers and lifetime views from week to week."""
    return summarize_channel_weeks(read_table(spark, data_dir, "channel_responses"))
