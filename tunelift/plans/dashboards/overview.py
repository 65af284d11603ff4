"""Metric cards, a date histogram and top-ten lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import SECONDS_PER_HOUR, floor_timestamp
from tunelift.operators.grids import explode_literals, build_grid
from tunelift.operators.ranking import top_per_key
from tunelift.records.events import uploads
from tunelift.records.history import METRICS, history_videos
from tunelift.records.music import SCENARIOS, read_classified_uploads, scenario_name
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import checkpointed


def channel_size() -> Column:
    """Classify a channel as ``small``, ``medium`` or ``large`` by ``total_subscribers``."""
    subscribers = F.col("total_subscribers")
    return (
        F.when(subscribers < 10_000, "small")
        .when(subscribers < 1_000_000, "medium")
        .otherwise("large")
    )


def cube_metrics(videos: DataFrame) -> DataFrame:
    """Cube metrics by year, music category and channel size, marking rolled-up dimensions as ``all``.

    Videos are pre-aggregated by channel so that the cube expands far fewer rows.
    """
    dimensions = {
        "year": F.col("year").cast("string"),
        "music": scenario_name("music_track"),
        "channel_size": channel_size(),
    }
    metric_sums = [zero_if_null(F.sum(metric)).alias(metric) for metric in METRICS]
    channel_totals = (
        videos.withColumns(dimensions)
        .groupBy(*dimensions, "channel_id")
        .agg(
            F.count("*").alias("n_videos"),
            *metric_sums,
            F.max("views").alias("max_views"),
        )
    )
    metric_cube = channel_totals.cube(*dimensions).agg(
        F.sum("n_videos").alias("n_videos"),
        F.count_distinct("channel_id").alias("n_channels"),
        *metric_sums,
        F.max("max_views").alias("max_views"),
    )
    return metric_cube.fillna("all", list(dimensions))


@report
def dashboard_metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the metric cards for every combination of the year, music and channel size filters."""
    return cube_metrics(history_videos(read_table(spark, data_dir, "video_history")))


def bucket_uploads(
    classified_uploads: DataFrame, bucket_seconds: int, condition: Column | str = "true"
) -> DataFrame:
    """Count uploads matching ``condition`` per time bucket and music category, including empty buckets."""
    join_keys = ["bucket_start", "music_category"]
    counts = checkpointed(
        classified_uploads.filter(condition)
        .groupBy(
            floor_timestamp("published_at", bucket_seconds).alias("bucket_start"),
            "music_category",
        )
        .agg(
            F.count("*").alias("n_uploads"),
            F.count_distinct("channel_id").alias("n_channels"),
        )
    )
    epoch_seconds = F.unix_seconds("bucket_start")
    start, end = counts.agg(
        zero_if_null(F.min(epoch_seconds)), zero_if_null(F.max(epoch_seconds) + 1)
    ).first()
    buckets = classified_uploads.sparkSession.range(start, end, bucket_seconds)
    grid = buckets.select(F.timestamp_seconds("id"), explode_literals(SCENARIOS)).toDF(
        *join_keys
    )
    window = Window.partitionBy("music_category").orderBy("bucket_start")
    return (
        grid.join(counts, join_keys, "left")
        .fillna(0)
        .withColumn("running_uploads", F.sum("n_uploads").over(window))
    )


@report
def dashboard_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads from channels with at least 1,000 subscribers by music category, in six-hour buckets."""
    return bucket_uploads(
        read_classified_uploads(spark, data_dir),
        6 * SECONDS_PER_HOUR,
        "total_subscribers >= 1000",
    )


def count_terms(df: DataFrame, fields: Sequence[str], n: int = 10) -> DataFrame:
    """Count each field's ``n`` most frequent NFC-normalized values, plus an ``other`` row and a ``missing`` row."""
    counts = checkpointed(
        df.unpivot([], list(fields), "field", "term")
        .withColumn("term", normalize_nfc("term"))
        .groupBy("field", "term")
        .agg(F.count("*").alias("n_uploads"))
    )
    top_terms = top_per_key(
        counts.filter("term IS NOT NULL"), ["field"], [F.desc("n_uploads"), "term"], n
    )
    # "other" is the non-null total minus the top terms. Zero-count rows ensure "other" and "missing" always appear.
    signed_counts = (
        counts.selectExpr("field", "term IS NULL AS is_missing", "n_uploads")
        .union(top_terms.selectExpr("field", "false", "-n_uploads"))
        .union(
            build_grid(
                df.sparkSession, field=fields, is_missing=(False, True), n_uploads=[0]
            )
        )
    )
    remaining_counts = signed_counts.groupBy("field", "is_missing").agg(
        F.sum("n_uploads").alias("n_uploads")
    )
    return top_terms.selectExpr(
        "field", "position", "'top' AS kind", "term", "n_uploads"
    ).union(
        remaining_counts.selectExpr(
            "field",
            f"{n + 1} + int(is_missing)",
            "IF(is_missing, 'missing', 'other')",
            "NULL",
            "n_uploads",
        )
    )


@report
def dashboard_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-ten panels for channels, track titles and artists."""
    videos = uploads(read_table(spark, data_dir, "upload_events"))
    return count_terms(videos, ["channel_name", "track_title", "track_artist"])
