"""ISO-8601 parsing and UTC calendar fields that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_DATE_PART_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DATE_PART_PATTERN}\z"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PART_PATTERN}T\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)\z"
)
_DURATION_PATTERN = (
    r"\AP(?=T?\d)(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` timestamp that ends in ``Z`` or a UTC offset."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_duration(text: ColumnOrName) -> Column:
    """Parse a ``P[nD][T[nH][nM][nS]]`` duration into seconds. At least one component is required."""
    days, hours, minutes, seconds = (
        F.concat(F.lit("0"), F.regexp_extract(text, _DURATION_PATTERN, group)).cast(
            "bigint"
        )
        for group in (1, 2, 3, 4)
    )
    total_seconds = (
        days * SECONDS_PER_DAY + hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )
    return F.when(as_column(text).rlike(_DURATION_PATTERN), total_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def floor_timestamp(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``interval_seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def timestamp_from_micros(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding any local time zone conversion."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def date_fields(date: ColumnOrName) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day_of_week`` (1 is Sunday) from a date."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_week": F.dayofweek(date),
    }


def utc_date_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the ``date_fields`` of a timestamp in UTC."""
    return date_fields(utc_date(timestamp))


def utc_time_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the UTC ``hour``, ``minute`` and ``second`` of a timestamp as integers."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return {
        "hour": (second_of_day / SECONDS_PER_HOUR).cast("int"),
        "minute": (second_of_day % SECONDS_PER_HOUR / 60).cast("int"),
        "second": (second_of_day % 60).cast("int"),
    }


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC without fractional seconds, e.g. ``2025-01-02T03:04:05+00:00``."""
    time_part = F.format_string(
        "T%02d:%02d:%02d+00:00", *utc_time_fields(timestamp).values()
    )
    return F.concat(utc_date(timestamp).cast("string"), time_part)
