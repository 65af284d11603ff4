"""Performance lift of historical videos with music over those without."""

import math
from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import Z_95, log_per_subscriber
from tunelift.operators.percentiles import percentile, ranked_histogram
from tunelift.records.history import METRICS, unpivot_metrics, history_videos
from tunelift.records.music import NO_MUSIC, SCENARIOS
from tunelift.sources.tables import read_table


def _no_music_baseline(column: str, partition_key: str) -> Column:
    """Return ``column`` from the no-music row of each window partition, which has at most three rows."""
    return F.max(F.when(F.col("music_category") == NO_MUSIC, F.col(column))).over(
        Window.partitionBy(partition_key)
    )


def _counts_by_category(videos: DataFrame) -> DataFrame:
    return unpivot_metrics(videos, "music_track").withColumnRenamed(
        "music_track", "music_category"
    )


def compare_categories(videos: DataFrame) -> DataFrame:
    """Compute the total, mean, exact median and lift (geometric mean ratio to no music) per metric and category."""
    group_keys = ["metric", "music_category"]
    summary = (
        ranked_histogram(_counts_by_category(videos), group_keys, "value")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n_equal) AS n_videos"),
            F.expr("sum(n_equal * value) AS total"),
            F.expr("sum(n_equal * value) / sum(n_equal) AS mean_value"),
            percentile("value", 0.5).alias("median_value"),
            F.expr("sum(n_equal * log1p(value)) / sum(n_equal) AS mean_log"),
        )
    )
    return summary.withColumn(
        "lift", F.exp(F.col("mean_log") - _no_music_baseline("mean_log", "metric"))
    ).drop("mean_log")


@report
def music_category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views, likes and comments across videos with no music, non-chart music and chart music."""
    return compare_categories(
        history_videos(read_table(spark, data_dir, "video_history"))
    )


def compute_approx_quantiles(
    videos: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles per metric and music category in one pass, with at most 0.01% rank error."""
    quantiles = (
        _counts_by_category(videos)
        .groupBy("metric", "music_category")
        .agg(
            F.count("*").alias("n_videos"),
            F.percentile_approx(
                "value", [percent / 100 for percent in percentiles], 10_000
            ).alias("values"),
        )
    )
    percentile_columns = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("percentile", "approx_value")
    return quantiles.select("*", percentile_columns).select(
        "metric", "music_category", "percentile", "n_videos", "approx_value"
    )


@report
def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of views, likes and comments for each music category."""
    return compute_approx_quantiles(
        history_videos(read_table(spark, data_dir, "video_history"))
    )


def compare_within_channels(videos: DataFrame, min_videos: int = 3) -> DataFrame:
    """Compute view lift over each channel's no-music baseline by music category, with a 95% confidence interval."""
    log_views = F.log1p("views")
    category_stats = (
        videos.filter("channel_id IS NOT NULL")
        .groupBy("channel_id", F.col("music_track").alias("music_category"))
        .agg(
            F.count("*").alias("n"),
            F.avg(log_views).alias("mean"),
            F.var_samp(log_views).alias("variance"),
        )
        .filter(F.col("n") >= min_videos)
        .withColumn("summary", F.struct("n", "mean", "variance"))
        .withColumn("silent", _no_music_baseline("summary", "channel_id"))
    )
    log_lift = F.expr("mean - silent.mean")
    margin = Z_95 * F.expr("sqrt(variance / n + silent.variance / silent.n)")
    return category_stats.filter(
        (F.col("music_category") != NO_MUSIC) & F.isnotnull("silent")
    ).select(
        "channel_id",
        "music_category",
        F.col("n").alias("n_with"),
        F.col("silent.n").alias("n_without"),
        F.exp(log_lift).alias("lift"),
        F.exp(log_lift - margin).alias("lift_low"),
        F.exp(log_lift + margin).alias("lift_high"),
    )


@report
def within_channel_music_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the view lift from music within each channel, with a confidence interval."""
    return compare_within_channels(
        history_videos(read_table(spark, data_dir, "video_history"))
    )


def _poisson_weight(*hash_columns: str) -> Column:
    """Derive a Poisson(1) weight from a hash of the columns, so it is deterministic across reruns and task retries."""
    scale = 2**32
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    uniform = f"pmod(xxhash64({', '.join(hash_columns)}), {scale})"
    branches = " ".join(
        f"WHEN {uniform} < {int(threshold * scale)} THEN {k}"
        for k, threshold in enumerate(cdf)
    )
    return F.expr(f"CASE {branches} ELSE 12 END")


def bootstrap_lift(videos: DataFrame, n_resamples: int = 2000) -> DataFrame:
    """Estimate the lift in each metric per subscriber, with a 95% confidence interval from resampling whole channels.

    Uses the Poisson bootstrap of Chamandy et al., "Estimating Uncertainty for Massive Data Streams"
    (2012). Each channel is aggregated to one row of sums, which gets a random weight in each draw; draw 0
    is the unweighted sample. Each task pre-aggregates its channels per draw, so only partial sums are shuffled.
    """
    aggregates = {}
    for metric, category in product(METRICS, SCENARIOS):
        y = F.when(F.col("music_track") == category, log_per_subscriber(metric))
        aggregates |= {
            f"n_{metric}_{category}": F.count(y),
            f"y_{metric}_{category}": F.sum(y),
        }
    draw_totals = (
        videos.filter("channel_id IS NOT NULL")
        .groupBy("channel_id")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .repartition(videos.sparkSession.sparkContext.defaultParallelism)
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn(
            "weight",
            F.when(F.col("draw") == 0, 1).otherwise(
                _poisson_weight("channel_id", "draw")
            ),
        )
        .groupBy("draw")
        .agg(*(F.expr(f"sum(weight * {name}) AS {name}") for name in aggregates))
    )

    def build_mean_sql(metric: str, category: int) -> str:
        return f"try_divide(y_{metric}_{category}, n_{metric}_{category})"

    contrasts = [
        f"'{metric}', {category}, n_{metric}_{category}, {build_mean_sql(metric, category)} - {build_mean_sql(metric, NO_MUSIC)}"
        for metric, category in product(METRICS, SCENARIOS)
        if category != NO_MUSIC
    ]
    stack_sql = f"stack({len(contrasts)}, {', '.join(contrasts)}) AS (metric, music_category, n, gap)"
    log_lifts = draw_totals.selectExpr("draw", stack_sql).dropna()
    # Round to nine decimals to remove floating-point noise caused by summation order.
    resampled_log_lift = F.when(F.col("draw") > 0, F.round("gap", 9))
    return log_lifts.groupBy("metric", "music_category").agg(
        F.min_by("n", "draw").alias("n_videos"),
        F.exp(F.min_by("gap", "draw")).alias("lift"),
        F.exp(F.percentile(resampled_log_lift, 0.025)).alias("lift_low"),
        F.exp(F.percentile(resampled_log_lift, 0.975)).alias("lift_high"),
    )


@report
def music_lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the lift from music, accounting for within-channel correlation."""
    return bootstrap_lift(history_videos(read_table(spark, data_dir, "video_history")))
