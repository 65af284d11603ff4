"""Select the first, last or top N rows per key.

Spark applies a small limit on ``row_number`` both before and after the shuffle, so each map task
emits only its local top rows per key and no single task receives all the rows of a hot key.
Unlike ``max_by`` over a struct, this also lets Spark prune unused columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, ranked from 1. Null keys form their own group."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` values for each key; nulls rank lowest."""
    return first_per_key(df, keys, [F.desc(name) for name in order])
