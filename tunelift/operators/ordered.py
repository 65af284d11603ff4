"""Running aggregates over groups of any size.

A window function sorts each group in one task. Here the rows are range-partitioned on both the group
and order columns, which splits a large group into consecutive, evenly sized partitions. Windows run
within each partition and are combined with a carry computed from the other partitions' partial
aggregates. At most one group crosses each partition boundary, so the carry table has fewer than two
rows per shuffle partition regardless of the data, and is safe to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName
from tunelift.functions.numbers import zero_if_null
from tunelift.storage.workspace import checkpointed


@dataclass(frozen=True)
class WindowAggregate:
    """A group aggregate and the function that combines its partition-local value with the carry."""

    aggregate: Callable[[ColumnOrName], Column]
    column: ColumnOrName
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, column: ColumnOrName, window: WindowSpec) -> Column:
        """Aggregate over the preceding rows, or over all rows if ``whole_group`` is set."""
        end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def sum_before(column: ColumnOrName) -> WindowAggregate:
    """Define a sum over the group's preceding rows, or 0 if there are none."""
    return WindowAggregate(
        F.sum, column, lambda carry, local: zero_if_null(carry) + zero_if_null(local)
    )


def max_before(column: ColumnOrName) -> WindowAggregate:
    """Define a maximum over the group's preceding rows, or null if there are none."""
    return WindowAggregate(F.max, column, F.greatest)


def sum_overall(column: ColumnOrName) -> WindowAggregate:
    """Define a sum over the whole group."""
    return WindowAggregate(F.sum, column, F.coalesce, whole_group=True)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate, computed per group in ascending ``order``. Empty ``keys`` means a single group.

    The input is checkpointed to keep its partitioning stable, so select only the columns that are needed.
    Rows that tie on ``order`` stay in the same partition, in no particular order.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = df.repartitionByRange(*keys, *order)
    tagged = checkpointed(
        partitioned.withColumn("_slice", F.spark_partition_id())
    ).withColumn("_group", group_key)

    carry_window = Window.partitionBy("_group").orderBy("_slice")
    carry_df = (
        tagged.groupBy("_group", "_slice")
        .agg(*(agg.aggregate(agg.column).alias(name) for name, agg in aggs.items()))
        .withColumn("_slices", F.count("*").over(Window.partitionBy("_group")))
        .filter("_slices > 1")
        .select(
            "_group",
            "_slice",
            *(
                agg.over(name, carry_window).alias(f"_{name}")
                for name, agg in aggs.items()
            ),
        )
    )

    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_cols = (
        agg.combine(F.col(f"_{name}"), agg.over(agg.column, local_window)).alias(name)
        for name, agg in aggs.items()
    )
    return tagged.join(F.broadcast(carry_df), ["_group", "_slice"], "left").select(
        *df.columns, *running_cols
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add ``name``: the value of ``column`` in the group's previous row, like ``lag``. ``order`` must be unique."""
    previous_row = max_before(F.struct(*order, F.col(column).alias("_value")))
    return with_running_aggregates(df, keys, order, **{name: previous_row}).withColumn(
        name, F.col(name)["_value"]
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: the zero-based row index within the group."""
    return with_running_aggregates(df, keys, order, **{name: sum_before(F.lit(1))})


def with_trailing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    n: int,
    name: str,
) -> DataFrame:
    """Add ``name``: an array of the non-null values of ``column`` in up to ``n`` preceding rows.

    Groups are split into blocks of ``50 * n`` rows, and each block's last ``n`` rows are replicated into the next.
    """
    indexed = with_row_index(df, keys, order, "_index")
    primary_block, overlap_block = (
        F.floor((F.col("_index") + offset) / (50 * n)) for offset in (0, n)
    )
    trailing_window = (
        Window.partitionBy(*keys, "_block").orderBy("_index").rowsBetween(-n, -1)
    )
    return (
        indexed.withColumn(
            "_block", F.explode(F.sequence(primary_block, overlap_block))
        )
        .withColumn(name, F.collect_list(column).over(trailing_window))
        .filter(F.col("_block") == primary_block)
        .drop("_index", "_block")
    )
