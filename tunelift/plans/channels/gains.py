"""Daily view gains per channel, derived from cumulative video view counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import utc_date
from tunelift.operators.joins import find_hot_keys, lookup
from tunelift.operators.ordered import max_before, with_running_aggregates
from tunelift.records.readings import readings
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import materialized


def _readings_with_peaks(video_stats: DataFrame, crowd: int) -> DataFrame:
    """Return each reading with ``peak``, the maximum view count across the video's earlier readings.

    Extracting readings and computing peaks share one shuffle by video. Hot keys (videos with more than
    ``crowd`` rows) are range-partitioned instead.
    """
    view_counts = video_stats.select(
        "video_id", "read_at", "reading_id", "channel_id", "view_count"
    )
    hot_keys = materialized(find_hot_keys(view_counts, ["video_id"], crowd))
    regular_df = readings(
        lookup(view_counts, hot_keys, ["video_id"], "left_anti").repartition("video_id")
    )
    preceding_window = (
        Window.partitionBy("video_id")
        .orderBy("read_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peaks = regular_df.withColumn("peak", F.max("view_count").over(preceding_window))
    if hot_keys.isEmpty():
        return peaks
    hot_df = readings(lookup(view_counts, hot_keys, ["video_id"]))
    return peaks.unionByName(
        with_running_aggregates(
            hot_df, ["video_id"], ["read_at"], peak=max_before("view_count")
        )
    )


def attribute_view_gains(video_stats: DataFrame, crowd: int = 5000) -> DataFrame:
    """Sum view gains by channel and reading date. If a count drops, gains are zero until it exceeds its prior peak."""
    video_gains = (
        _readings_with_peaks(video_stats, crowd)
        .groupBy("channel_id", utc_date("read_at").alias("day"), "video_id")
        .agg(F.expr("sum(greatest(view_count - coalesce(peak, 0), 0)) AS gain"))
    )
    return video_gains.groupBy("channel_id", "day").agg(
        F.count("*").alias("n_videos"),
        F.sum("gain").alias("views_gained"),
        F.min_by("video_id", F.struct(-F.col("gain"), "video_id")).alias(
            "top_video_id"
        ),
        F.max("gain").alias("top_video_gain"),
    )


@report
def channel_daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative view counts to daily gains per channel, and identify the top contributing video."""
    return attribute_view_gains(read_table(spark, data_dir, "video_stats"))
