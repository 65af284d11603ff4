"""Read only the part of a stored table that a batch affects, even with arbitrarily late data."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName
from tunelift.functions.times import MICROS_PER_DAY, timestamp_from_micros, utc_date
from tunelift.operators.joins import lookup
from tunelift.storage.keyed_table import KeyedTable

# Above this limit, date ranges are merged across their shortest gaps to keep the filter small.
_MAX_DATE_RANGES = 32


def build_date_filter(
    column: str,
    batch: DataFrame,
    timestamp: ColumnOrName,
    before: int = 0,
    after: int = 0,
) -> Column:
    """Build a scan filter limiting ``column`` to the batch's UTC dates, padded by ``before`` and ``after`` days.

    Only distinct dates are collected to the driver, so the result size is bounded.
    """
    epoch_days = (
        batch.select(F.unix_date(utc_date(timestamp)).alias("day")).dropna().distinct()
    )
    days = sorted(row["day"] for row in epoch_days.collect())
    if not days:
        return F.lit(False)
    gaps = [
        (last, first)
        for last, first in pairwise(days)
        if first - last > before + after + 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1])
    ranges = zip(
        [days[0], *(first for _, first in gaps)],
        [*(last for last, _ in gaps), days[-1]],
    )
    bounds = (
        ((first - before) * MICROS_PER_DAY, (last + after + 1) * MICROS_PER_DAY - 1)
        for first, last in ranges
    )
    return reduce(
        or_,
        (
            F.col(column).between(
                timestamp_from_micros(start), timestamp_from_micros(end)
            )
            for start, end in bounds
        ),
    )


def read_affected_rows(
    table: KeyedTable,
    predicate: Column,
    batch: DataFrame,
    join_keys: Sequence[str],
    pending: DataFrame | None = None,
) -> DataFrame:
    """Read stored rows that satisfy ``predicate`` and match the batch on ``join_keys``. No other rows are shuffled.

    ``pending`` rows, which the batch is about to upsert, are treated as stored. If the table does not exist
    yet, there is no shuffle to avoid, so all pending rows that satisfy ``predicate`` are returned.
    """
    batch_keys = batch.select(*join_keys).distinct()

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup(df.filter(predicate), batch_keys, join_keys, "left_semi")

    if pending is None:
        return table.read(filter_affected)
    return (
        table.read_with(pending, filter_affected)
        if table.exists()
        else pending.filter(predicate)
    )
