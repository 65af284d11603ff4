"""Pearson and exact Spearman correlations between video features and metrics.

Ranks depend on the sample: videos with a non-null metric and, for one feature, non-null channel
lifetime views as well. This gives six samples. Each distinct value is ranked for all samples in one
pass, which avoids shuffling the videos for each feature-metric pair.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import correlation, null_if_negative
from tunelift.functions.times import utc_time_fields
from tunelift.operators.grids import build_grid
from tunelift.operators.joins import lookup
from tunelift.operators.ordered import sum_before, with_running_aggregates
from tunelift.records.history import METRICS, history_videos
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import materialized

CORRELATION_FEATURES = (
    "total_subscribers",
    "total_views",
    "year",
    "month",
    "day_of_week",
    "hour",
    "music_track",
)

_ALWAYS_KNOWN = "total_subscribers"
_MAYBE_UNKNOWN = "total_views"
# These features have at most 10,000 distinct values, so their rank tables are broadcast.
_LOW_CARDINALITY_FEATURES = ("year", "month", "day_of_week", "hour", "music_track")
_SAMPLES = list(product((_ALWAYS_KNOWN, _MAYBE_UNKNOWN), METRICS))


def _variables(videos: DataFrame) -> DataFrame:
    """Select each video's features and metrics as doubles, with counts transformed to ln(count + 1)."""
    log_columns = {
        name: F.log1p(null_if_negative(name))
        for name in ("total_subscribers", "total_views", *METRICS)
    }
    transformed = videos.withColumns(
        {**log_columns, "hour": utc_time_fields("published_at")["hour"]}
    )
    return transformed.select(
        *(F.col(name).cast("double") for name in (*CORRELATION_FEATURES, *METRICS))
    )


def _rank_values(variables: DataFrame) -> DataFrame:
    """For each ``variable`` and ``value``, compute ``ranks``, an array of its average rank in each sample."""
    sample_flags = {
        f"n_{i}": F.isnotnull(feature) & F.isnotnull(metric)
        for i, (feature, metric) in enumerate(_SAMPLES)
    }
    histogram = (
        variables.withColumns(sample_flags)
        .unpivot(list(sample_flags), variables.columns, "variable", "value")
        .filter("value IS NOT NULL")
        .groupBy("variable", "value")
        .agg(*(F.count_if(name).alias(name) for name in sample_flags))
    )
    preceding_counts = {f"{name}_below": sum_before(name) for name in sample_flags}
    ranks = F.array(
        *(F.expr(f"{name}_below + ({name} + 1) / 2") for name in sample_flags)
    )
    return with_running_aggregates(
        histogram, ["variable"], ["value"], **preceding_counts
    ).select("variable", "value", ranks.alias("ranks"))


def _feature_metric_pair(feature: str, metric: str) -> Column:
    sample_index = _SAMPLES.index(
        (feature if feature == _MAYBE_UNKNOWN else _ALWAYS_KNOWN, metric)
    )
    return F.expr(f"""struct(
            '{feature}' AS feature, '{metric}' AS metric, {feature} AS x, {metric} AS y,
            {feature}_ranks[{sample_index}] AS x_rank, {metric}_ranks[{sample_index}] AS y_rank
        )""")


def correlate_features(videos: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per feature-metric pair, over videos where both are non-null."""
    ranked = variables = materialized(_variables(videos))
    ranks = materialized(_rank_values(variables))
    for name in variables.columns:
        rank_lookup = ranks.filter(F.col("variable") == name).selectExpr(
            f"value AS {name}", f"ranks AS {name}_ranks"
        )
        ranked = lookup(
            ranked,
            (
                F.broadcast(rank_lookup)
                if name in _LOW_CARDINALITY_FEATURES
                else rank_lookup
            ),
            [name],
            "left",
        )
    correlations = (
        ranked.select(
            F.inline(
                F.array(
                    *(
                        _feature_metric_pair(feature, metric)
                        for feature, metric in product(CORRELATION_FEATURES, METRICS)
                    )
                )
            )
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("feature", "metric")
        .agg(
            F.count("*").alias("n_videos"),
            correlation("x", "y").alias("pearson"),
            correlation("x_rank", "y_rank").alias("spearman"),
        )
    )
    pairs = build_grid(
        videos.sparkSession, feature=CORRELATION_FEATURES, metric=METRICS
    )
    return pairs.join(correlations, ["feature", "metric"], "left").fillna(
        0, ["n_videos"]
    )


@report
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Pearson and Spearman correlations of channel size, timing and music with each metric."""
    return correlate_features(
        history_videos(read_table(spark, data_dir, "video_history"))
    )
