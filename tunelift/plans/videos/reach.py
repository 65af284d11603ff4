"""Reach by publication time, hashtag and individual video."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import interactions, log_per_subscriber
from tunelift.functions.text import hashtags
from tunelift.functions.times import utc_time_fields
from tunelift.operators.grids import build_grid
from tunelift.operators.ordered import with_trailing
from tunelift.operators.percentiles import percentile, ranked_histogram
from tunelift.operators.ranking import top_per_key
from tunelift.records.history import history_videos
from tunelift.records.music import CHART_MUSIC
from tunelift.sources.tables import read_table


def summarize_posting_times(videos: DataFrame) -> DataFrame:
    """Compute median views and the geometric mean of views per subscriber for all 168 UTC hours of the week."""
    group_keys = ["day_of_week", "hour"]
    histogram = ranked_histogram(
        videos.withColumn("hour", utc_time_fields("published_at")["hour"]),
        group_keys,
        "views",
        n_charted=F.count_if(F.col("music_track") == CHART_MUSIC),
        log_reach=F.sum(log_per_subscriber("views")),
    )
    hourly_stats = histogram.groupBy(*group_keys).agg(
        F.sum("n_equal").alias("n_videos"),
        F.sum("n_charted").alias("n_chart_music"),
        percentile("views", 0.5).alias("median_views"),
        F.exp(F.sum("log_reach") / F.sum("n_equal")).alias("reach"),
    )
    week_grid = build_grid(videos.sparkSession, day_of_week=range(1, 8), hour=range(24))
    return week_grid.join(hourly_stats, group_keys, "left").fillna(
        0, ["n_videos", "n_chart_music"]
    )


@report
def posting_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach by weekday and hour of publication, normalized by channel size."""
    return summarize_posting_times(
        history_videos(read_table(spark, data_dir, "video_history"))
    )


def compare_hashtags(video_history: DataFrame, min_videos: int = 5) -> DataFrame:
    """Aggregate usage and reach per hashtag. Tags are extracted first to avoid shuffling titles and descriptions."""
    return (
        history_videos(
            video_history.withColumn("hashtags", hashtags("title", "description"))
        )
        .withColumn("hashtag", F.explode("hashtags"))
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n_videos"),
            F.count_distinct("channel_id").alias("n_channels"),
            F.sum("views").alias("total_views"),
            F.exp(F.avg(log_per_subscriber("views"))).alias("reach"),
            F.avg((F.col("music_track") == CHART_MUSIC).cast("int")).alias(
                "chart_music_share"
            ),
        )
        .filter(F.col("n_videos") >= min_videos)
    )


@report
def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reach of the hashtags used in titles and descriptions."""
    return compare_hashtags(read_table(spark, data_dir, "video_history"))


def find_outliers(
    videos: DataFrame, factor: float = 10, lookback: int = 20, min_prior_videos: int = 5
) -> DataFrame:
    """Find videos with at least ``factor`` times the median views of the channel's previous ``lookback`` videos."""
    channel_videos = videos.filter("channel_id IS NOT NULL").selectExpr(
        "video_id",
        "channel_id",
        "published_at",
        "music_track AS music_category",
        "views",
    )
    median_sql = (
        "(double(recent[(size(recent) - 1) DIV 2]) + recent[size(recent) DIV 2]) / 2"
    )
    return (
        with_trailing(
            channel_videos,
            ["channel_id"],
            ["published_at", "video_id"],
            "views",
            lookback,
            "recent",
        )
        .withColumn("recent", F.sort_array("recent"))
        .withColumn(
            "baseline_views",
            F.when(F.size("recent") >= min_prior_videos, F.expr(median_sql)),
        )
        .filter(
            (F.col("baseline_views") > 0)
            & (F.col("views") >= factor * F.col("baseline_views"))
        )
        .withColumn("multiple", F.col("views") / F.col("baseline_views"))
        .drop("recent")
    )


@report
def viral_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viral videos: those with at least ten times their channel's trailing median views."""
    return find_outliers(history_videos(read_table(spark, data_dir, "video_history")))


def rank_videos(videos: DataFrame, n: int = 5) -> DataFrame:
    """Return each channel's ``n`` most viewed videos, with their engagement rate and share of channel views."""
    videos = videos.filter("channel_id IS NOT NULL")
    channel_totals = videos.groupBy("channel_id").agg(
        F.sum(F.col("views").cast("double")).alias("channel_views")
    )
    top_videos = top_per_key(videos, ["channel_id"], [F.desc("views"), "video_id"], n)
    return top_videos.join(channel_totals, "channel_id").select(
        "channel_id",
        "position",
        "video_id",
        "title",
        F.col("music_track").alias("music_category"),
        "views",
        F.try_divide(interactions("likes", "comments"), "views").alias(
            "engagement_rate"
        ),
        F.try_divide("views", "channel_views").alias("view_share"),
    )


@report
def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each channel's five most viewed shorts."""
    return rank_videos(history_videos(read_table(spark, data_dir, "video_history")))
