"""Counts, ratios and statistics that return null instead of failing on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName, as_column

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def null_if_negative(count: ColumnOrName) -> Column:
    """Replace negative values, which are sentinels for hidden counts, with null."""
    count = as_column(count)
    return F.when(count >= 0, count)


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def null_if_nan(column: ColumnOrName) -> Column:
    """Cast to double, replacing NaN with null."""
    return F.when(~F.isnan(column), as_column(column).cast("double"))


def log_per_subscriber(
    count: ColumnOrName, subscribers: ColumnOrName = "total_subscribers"
) -> Column:
    """Normalize a video metric by channel size: ``ln((count + 1) / (subscribers + 1))``."""
    return F.log1p(count) - F.log1p(subscribers)


def interactions(likes: ColumnOrName, comments: ColumnOrName) -> Column:
    """Return likes plus comments as a double, or null if either is null or negative."""
    return null_if_negative(likes).cast("double") + null_if_negative(comments)


def has_multiple_values(column: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct values. Unlike a variance check, this aggregate is exact."""
    return F.min(column) < F.max(column)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two null-free columns, or null if either is constant (where ``corr`` fails)."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
