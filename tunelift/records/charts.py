"""Parse chart CSV records and derive chart entries and the current chart snapshot."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.functions import evaluate_once
from tunelift.functions.csv_records import (
    split_csv_fields,
    cast_csv_field,
    with_csv_record,
)
from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import parse_date
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key
from tunelift.sources.schemas import CHART_FIELDS

# The countries to include, given as the markets table or a collection of country codes.
Markets = DataFrame | Collection[str]

# Default country codes, grouped by region: North America, the Caribbean,
# Central America, South America, Europe and Oceania.
DEFAULT_MARKETS = """
    CA US MX
    AG BS BB CU DM GD JM HT DO KN LC VC TT PR
    BZ CR SV GT HN NI PA
    AR BR CL CO PE UY VE
    AL AD AM AT AZ BY BE BA BG HR CY DK EE FI FR GE DE GR IE IS IT XK
    LV LI LT LU MT MD MC ME NL PL PT GB CZ RO SM RS SK SI ES SE CH UA
    AU NZ
""".split()

# Columns that identify a delivered file and define the order in which files are applied.
FILE_KEYS = ["delivered_at", "file_path"]

_HEADER_PATTERN = r'\A(spotify_id|"spotify_id")(,|\z)'


def parse_chart_lines(lines: DataFrame) -> DataFrame:
    """Parse ``csv_line`` into 25 typed fields and an ``is_accepted`` flag, dropping headers and empty lines.

    A line is accepted if it has 25 fields, has no unclosed quotes, and every field is empty or valid for
    its type. All fields of a rejected line are null. Otherwise only empty fields become null, since "NA"
    is a valid song name.
    """
    line = F.col("csv_line")
    records = lines.filter((line != "") & ~line.rlike(_HEADER_PATTERN))
    parsed = with_csv_record(records, "csv_line", CHART_FIELDS, "record")
    return parsed.selectExpr(
        *lines.columns, "record IS NOT NULL AS is_accepted", "record.*"
    )


def parse_chart_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-empty line into ``header`` and report validation errors in ``problem``.

    ``problem`` is null if every chart field appears exactly once, in any order. Extra columns are allowed.
    """

    def header_error(label: str, is_invalid_count) -> Column:
        def count_occurrences(name: Column) -> Column:
            return F.size(
                F.filter(F.coalesce("header", F.array()), lambda field: field == name)
            )

        names = F.filter(
            F.lit(list(CHART_FIELDS)),
            lambda name: is_invalid_count(count_occurrences(name)),
        )
        return F.when(
            F.size(names) > 0,
            F.concat(F.lit(f"{label} columns: "), F.array_join(names, ", ")),
        )

    first_lines = first_per_key(lines, FILE_KEYS, [F.col("csv_line") == "", "line_no"])
    errors = F.concat_ws(
        "; ",
        header_error("missing", lambda n: n == 0),
        header_error("repeated", lambda n: n > 1),
    )
    headers = first_lines.select(
        *FILE_KEYS, split_csv_fields("csv_line").alias("header")
    )
    return headers.withColumn("problem", errors).replace("", None, "problem")


def parse_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines like ``parse_chart_lines``, taking the column order and count from each file's header.

    Header rows, including repeats, are dropped. If a file's header is invalid, all of its lines are rejected.
    """
    field_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in CHART_FIELDS)
    )
    joined = lookup(
        lines.filter("csv_line != ''"),
        headers.withColumn("places", field_indices),
        FILE_KEYS,
    )
    split = joined.withColumn(
        "fields", evaluate_once(split_csv_fields("csv_line"))
    ).filter("(fields = header) IS NOT TRUE")
    raw_values = {
        name: F.get("fields", F.col("places")[index])
        for index, name in enumerate(CHART_FIELDS)
    }
    typed = split.withColumns(
        {
            name: cast_csv_field(raw_values[name], dtype)
            for name, dtype in CHART_FIELDS.items()
        }
    )
    types_valid = reduce(
        and_,
        (
            F.isnotnull(name) | (raw_value == "")
            for name, raw_value in raw_values.items()
        ),
    )
    is_well_formed = F.expr(
        "problem IS NULL AND fields IS NOT NULL AND size(fields) = size(header)"
    )
    fields = (
        F.when(F.col("is_accepted"), F.col(name)).alias(name) for name in CHART_FIELDS
    )
    return typed.withColumn("is_accepted", is_well_formed & types_valid).select(
        *lines.columns, "is_accepted", *fields
    )


def filter_accepted_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the accepted rows from ``parse_chart_lines``, without the raw CSV line."""
    return parsed_lines.filter("is_accepted").drop("is_accepted", "csv_line")


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected rows from ``parse_chart_lines`` with only their original columns."""
    return parsed_lines.filter("NOT is_accepted").drop("is_accepted", *CHART_FIELDS)


def filter_by_markets(records: DataFrame, markets: Markets) -> DataFrame:
    """Keep records whose country is in ``markets``."""
    if isinstance(markets, DataFrame):
        return records.join(markets, "country", "left_semi").select(*records.columns)
    return records.filter(F.col("country").isin(*markets))


def filter_ranked_records(records: DataFrame) -> DataFrame:
    """Keep records with a song ID, a country, a positive rank and a valid ``snapshot_date``, parsed as a date."""
    ranked = records.filter(
        "spotify_id IS NOT NULL AND country IS NOT NULL AND daily_rank >= 1"
    )
    parsed = ranked.withColumn(
        "snapshot_date", evaluate_once(parse_date("snapshot_date"))
    )
    return parsed.filter("snapshot_date IS NOT NULL")


def placings(records: DataFrame) -> DataFrame:
    """Deduplicate ranked records by song, country and date, keeping the first by ``line_no``."""
    return first_per_key(
        filter_ranked_records(records),
        ["spotify_id", "country", "snapshot_date"],
        ["line_no"],
    )


def get_market_chart_entries(records: DataFrame, markets: Markets) -> DataFrame:
    """Return the deduplicated, ranked chart entries for the given markets."""
    return placings(filter_by_markets(records, markets))


def title_days(chart_entries: DataFrame) -> DataFrame:
    """Return the distinct pairs of NFC-normalized ``title`` and ``day`` on which that title charted."""
    with_name = chart_entries.filter("name IS NOT NULL")
    return with_name.select(
        normalize_nfc("name").alias("title"), F.col("snapshot_date").alias("day")
    ).distinct()


def first_record_per_song(records: DataFrame) -> DataFrame:
    """Return the first record for each non-null song ID."""
    return first_per_key(
        records.filter("spotify_id IS NOT NULL"), ["spotify_id"], ["line_no"]
    )


def latest_chart_day(records: DataFrame) -> date | None:
    """Return the latest valid ``snapshot_date``, or None if there is none."""
    return records.agg(F.max(parse_date("snapshot_date"))).first()[0]


def chart_snapshot(
    records: DataFrame,
    markets: Markets,
    today: date | None = None,
    order_by: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Return the first record, by ``order_by``, for each song that charted in ``markets`` today or yesterday.

    ``today`` defaults to the latest date in the records. Null song IDs are grouped as a single song.
    """
    today = today or latest_chart_day(records)
    days = (
        [day.isoformat() for day in (today, today - timedelta(days=1))] if today else []
    )
    recent = records.filter(F.col("snapshot_date").isin(days))
    return first_per_key(filter_by_markets(recent, markets), ["spotify_id"], order_by)


def distinct_titles(records: DataFrame) -> DataFrame:
    """Return the distinct NFC-normalized song names as ``track_title``."""
    return (
        records.filter("name IS NOT NULL")
        .select(normalize_nfc("name").alias("track_title"))
        .distinct()
    )


def current_titles(records: DataFrame, markets: Markets) -> DataFrame:
    """Return the titles in the current chart snapshot, used to identify chart music."""
    return distinct_titles(chart_snapshot(records, markets))
