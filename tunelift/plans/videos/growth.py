"""View counts at fixed video ages, interpolated from irregularly sampled readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import MICROS_PER_HOUR, micros_between
from tunelift.operators.joins import lookup
from tunelift.records.events import uploads
from tunelift.sources.tables import read_tables


def interpolate_views(
    videos: DataFrame,
    video_stats: DataFrame,
    ages_hours: Sequence[int] = (6, 24, 72, 168),
) -> DataFrame:
    """Linearly interpolate views at each target age from the nearest readings, without extrapolating.

    A video starts with 0 views at publication. The aggregation that finds the nearest readings breaks
    timestamp ties by highest reading_id, so no separate deduplication pass is needed.
    """
    readings = (
        lookup(
            video_stats.filter("view_count >= 0"),
            videos.select("video_id", "published_at", "has_track"),
            ["video_id"],
        )
        .withColumn("age", micros_between("published_at", "read_at"))
        .filter("age > 0")
    )
    age = F.col("age")
    reading = F.struct("age", "view_count")
    brackets = (
        F.struct(
            F.lit(hours).alias("age_hours"),
            F.max_by(
                reading,
                F.when(age < hours * MICROS_PER_HOUR, F.struct(age, "reading_id")),
            ).alias("before"),
            F.max_by(
                reading,
                F.when(age >= hours * MICROS_PER_HOUR, F.struct(-age, "reading_id")),
            ).alias("after"),
        )
        for hours in ages_hours
    )
    nearest_readings = (
        readings.groupBy("video_id", "has_track")
        .agg(F.array(*brackets).alias("brackets"))
        .select("video_id", "has_track", F.inline("brackets"))
        .filter("after IS NOT NULL")
    )
    target_age = F.col("age_hours").cast("bigint") * MICROS_PER_HOUR
    start_age = zero_if_null("before.age")
    start_views = zero_if_null("before.view_count")
    fraction = (target_age - start_age) / (F.col("after.age") - start_age)
    return nearest_readings.select(
        "video_id",
        "age_hours",
        (start_views + (F.col("after.view_count") - start_views) * fraction).alias(
            "views"
        ),
        (F.col("after.age") == target_age).alias("is_measured"),
        "has_track",
    )


@report
def video_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's views at 6 hours and at 1, 3 and 7 days after publication."""
    upload_events, video_stats = read_tables(
        spark, data_dir, "upload_events", "video_stats"
    )
    return interpolate_views(uploads(upload_events), video_stats)
