"""Weekly HyperLogLog sketches of the channels that use each track."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import utc_date, week_start
from tunelift.records.events import TRACK_KEYS, valid_events, filter_events_with_tracks
from tunelift.sources.tables import read_table
from tunelift.storage.versions import publish_table
from tunelift.storage.workspace import output_path

# 2**13 registers give a standard error of about 1%; low-cardinality sketches stay small and nearly exact.
_HLL_PRECISION = 13


def publish_weekly_sketches(events: DataFrame, sketch_dir: str) -> DataFrame:
    """Publish the event count and an HLL sketch of channel IDs per track and ``week_start``."""
    weekly = (
        filter_events_with_tracks(events.filter("channel_id IS NOT NULL"))
        .groupBy(*TRACK_KEYS, week_start(utc_date("published_at")).alias("week_start"))
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg(F.xxhash64("channel_id"), _HLL_PRECISION).alias(
                "channels"
            ),
        )
    )
    return publish_table(weekly, sketch_dir)


def estimate_reach(
    sketches: DataFrame, first_week: date = date.min, last_week: date = date.max
) -> DataFrame:
    """Merge the sketches in a range of weeks into event counts and approximate distinct channel counts per track."""
    return (
        sketches.filter(
            F.col("week_start").between(first_week.isoformat(), last_week.isoformat())
        )
        .groupBy(*TRACK_KEYS)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("channels")).alias("approx_channels"),
        )
    )


@report
def approx_track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct channels use each track, per week and overall."""
    events = valid_events(read_table(spark, data_dir, "upload_events"))
    sketches = publish_weekly_sketches(events, output_path(spark, "track-sketches"))
    weekly = sketches.selectExpr(
        *TRACK_KEYS,
        "string(week_start) AS period",
        "n_events",
        "hll_sketch_estimate(channels) AS approx_channels"
    )
    return weekly.unionByName(
        estimate_reach(sketches).withColumn("period", F.lit("all"))
    )
