"""Co-occurrence counts for a low-cardinality set of members, such as countries, over any number of items."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNTS = ("n_shared", "n_a_first", "n_b_first")


def count_shared_items(
    df: DataFrame, item: str, member: str, arrival: str
) -> DataFrame:
    """Return ``n_shared``, ``n_a_first`` and ``n_b_first`` for each member pair ``a`` < ``b`` with items in common.

    ``df`` has one row per item and member, with a numeric arrival time in the ``arrival`` column.
    To avoid generating pairs per item, each Arrow batch of items is reduced to one member-by-member
    matrix, and Spark sums the matrices.
    """

    def count_cooccurrences(batches):
        for batch in batches:
            members = batch.column("members")
            times = batch.column("times")
            names = members.flatten().unique().sort()
            col_indices = pc.index_in(members.flatten(), names).to_numpy()
            arrival_times = np.full((batch.num_rows, len(names)), np.nan)
            arrival_times[members.value_parent_indices().to_numpy(), col_indices] = (
                times.flatten().to_numpy()
            )
            is_present = ~np.isnan(arrival_times)
            n_shared, n_first = np.zeros((2, len(names), len(names)), dtype=np.int64)
            for i in range(len(names)):
                member_rows = arrival_times[is_present[:, i]]
                n_shared[i] = (~np.isnan(member_rows)).sum(axis=0)
                n_first[i] = (member_rows[:, [i]] < member_rows).sum(axis=0)
            a, b = np.nonzero(np.triu(n_shared, 1))
            yield pa.record_batch(
                [
                    names.take(a),
                    names.take(b),
                    n_shared[a, b],
                    n_first[a, b],
                    n_first[b, a],
                ],
                names=["a", "b", *_COUNTS],
            )

    items = df.groupBy(item).agg(
        F.collect_list(F.struct(member, arrival)).alias("found")
    )
    partial_counts = items.selectExpr(
        f"found.{member} AS members", f"found.{arrival} AS times"
    ).mapInArrow(
        count_cooccurrences,
        "a string, b string, n_shared bigint, n_a_first bigint, n_b_first bigint",
    )
    return partial_counts.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
