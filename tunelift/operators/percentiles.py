"""Exact percentiles without collecting a group's values in a single task.

Spark's ``percentile`` holds every distinct value of a group in one buffer. Here each distinct value is
counted and ranked by cumulative count, which reduces a percentile to a regular aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.operators.ordered import sum_before, sum_overall, with_running_aggregates


def ranked_histogram(
    df: DataFrame, keys: Sequence[str], column: str, **aggs: Column
) -> DataFrame:
    """Return ``n_equal``, ``n_below``, the group total ``n_all`` and any ``aggs`` per group and non-null value."""
    agg_cols = (
        agg.alias(name) for name, agg in {"n_equal": F.count("*"), **aggs}.items()
    )
    histogram = df.filter(F.isnotnull(column)).groupBy(*keys, column).agg(*agg_cols)
    return with_running_aggregates(
        histogram,
        keys,
        [column],
        n_below=sum_before("n_equal"),
        n_all=sum_overall("n_equal"),
    )


def percentile(column: str, fraction: float) -> Column:
    """Return an aggregate expression for the linearly interpolated percentile of a ``ranked_histogram`` group."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= index, F.col(column).cast("double")))

    position = (F.col("n_all") - 1) * float(fraction)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
