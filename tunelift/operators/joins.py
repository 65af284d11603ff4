"""Many-to-one and as-of joins that split hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.operators.ordered import max_before, with_running_aggregates


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that has one or a few rows per join key. Null keys never match.

    No broadcast is forced: Spark checks the dimension's size and broadcasts it only if it is small.
    Otherwise adaptive query execution splits skewed fact partitions across tasks. This works only
    if the join shares no shuffle with an upstream or downstream aggregation, which the null-safe
    comparison ensures by hashing the keys differently.
    """
    renamed = dimension.dropna(subset=list(keys)).withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return facts.join(renamed, join_condition, how).drop(*(f"_{key}" for key in keys))


def shuffled_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join, so neither side is broadcast. Hot keys are still split.

    Spark estimates the size of an unshuffled input from its files. Exploded rows and highly compressed
    arrays are many times larger than that estimate, and a broadcast would collect them all in one JVM.
    """
    return lookup(facts, dimension.hint("merge"), keys, how)


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, so a ``lookup`` can route those rows separately."""
    return df.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to the version of its key with the latest ``since`` at or before ``at``.

    Ties go to the highest ``tie_break``. Unmatched facts get nulls. Both sides are unioned into
    one timeline, which avoids joining each fact to every version of its key.
    """
    order_cols = [since, *tie_break]
    fields = order_cols + [
        name for name in versions.columns if name not in (*keys, *order_cols)
    ]
    version_rows = versions.dropna(subset=[*keys, since]).select(
        *keys,
        F.col(since).alias("_at"),
        F.lit(-1).cast("bigint").alias("_turn"),
        F.struct(*fields).alias("_version"),
    )
    # Facts sort after versions with the same timestamp; _turn also acts as a salt so hot timestamps can be split.
    fact_rows = facts.withColumns(
        {"_at": F.col(at), "_turn": F.shiftrightunsigned(F.xxhash64(*facts.columns), 1)}
    )
    timeline = fact_rows.unionByName(version_rows, allowMissingColumns=True)
    matched = with_running_aggregates(
        timeline, keys, ["_at", "_turn"], current=max_before("_version")
    )
    return matched.filter("_turn >= 0").select(*facts.columns, "current.*")
