"""Reach of shorts by their music's chart rank. The models use only chart membership, not rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import Z_95, log_per_subscriber
from tunelift.plans.music.classification import classify_by_publication_day
from tunelift.records.charts import get_market_chart_entries
from tunelift.records.events import uploads
from tunelift.records.readings import join_settled_readings
from tunelift.sources.tables import read_tables


def compare_ranks(
    videos_with_stats: DataFrame,
    market_entries: DataFrame,
    rank_cutoffs: Sequence[int] = (3, 10, 25),
) -> DataFrame:
    """Compute the geometric mean of views per subscriber by chart rank bucket, with a 95% confidence interval.

    The bucket, ``standing``, is based on the music's best rank in any market at publication:
    ``no_music``, ``uncharted``, the smallest ``top_<n>`` containing that rank, or ``lower``.
    """
    rank_bucket = F.when(~F.col("has_track"), "no_music").when(
        F.isnull("best_rank"), "uncharted"
    )
    for cutoff in sorted(rank_cutoffs):
        rank_bucket = rank_bucket.when(F.col("best_rank") <= cutoff, f"top_{cutoff}")
    log_reach = log_per_subscriber("view_count")
    mean = F.avg(log_reach)
    margin = Z_95 * F.sqrt(F.var_samp(log_reach) / F.count("*"))
    return (
        classify_by_publication_day(videos_with_stats, market_entries)
        .groupBy(rank_bucket.otherwise("lower").alias("standing"))
        .agg(
            F.count("*").alias("n_videos"),
            F.count_distinct("channel_id").alias("n_channels"),
            F.exp(mean).alias("reach"),
            F.exp(mean - margin).alias("reach_low"),
            F.exp(mean + margin).alias("reach_high"),
        )
    )


@report
def reach_by_chart_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reach of week-old shorts by their music's chart rank on the publication date."""
    upload_events, video_stats = read_tables(
        spark, data_dir, "upload_events", "video_stats"
    )
    market_entries = get_market_chart_entries(
        *read_tables(spark, data_dir, "chart_entries", "markets")
    )
    return compare_ranks(
        join_settled_readings(uploads(upload_events), video_stats), market_entries
    )
