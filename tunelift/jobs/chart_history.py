"""Maintain the chart history table by upserting new and corrected entries from daily CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.operators.ranking import last_per_key
from tunelift.records.charts import (
    filter_accepted_records,
    parse_chart_lines,
    placings,
    filter_ranked_records,
    rejected_lines,
)
from tunelift.sources.tables import read_table, read_tables
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import materialized, output_path

_KEY_COLUMNS = ["snapshot_date", "country", "spotify_id"]
_ORDER_COLUMNS = ["delivered_at", "line_no"]


def open_line_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Open the quarantine table that stores rejected CSV lines with their raw text."""
    return KeyedTable(spark, path, ["delivered_at", "line_no"])


def open_chart_history(spark: SparkSession, path: str) -> KeyedTable:
    """Open the history table (25 fields per song, country and date). The latest delivery wins in any merge order."""
    return KeyedTable(spark, path, _KEY_COLUMNS, _ORDER_COLUMNS)


def parse_and_quarantine_updates(
    chart_updates: DataFrame, quarantine: KeyedTable
) -> DataFrame:
    """Parse the delivered lines once, quarantine the rejected ones, and return both accepted and rejected rows."""
    parsed_df = materialized(parse_chart_lines(chart_updates))
    quarantine.upsert(rejected_lines(parsed_df))
    return parsed_df


@report
def parse_chart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered chart CSV lines into 25 typed fields and quarantine the invalid ones."""
    quarantine = open_line_quarantine(spark, output_path(spark, "rejected-lines"))
    return parse_and_quarantine_updates(
        read_table(spark, data_dir, "chart_updates"), quarantine
    ).drop("delivered_at", "csv_line")


def initialize_history(history: KeyedTable, chart_entries: DataFrame) -> None:
    """Seed the history from the downloaded chart if the table does not exist. Any delivery supersedes these rows."""
    if not history.exists():
        history.upsert(
            placings(chart_entries).selectExpr(
                "*", "timestamp(NULL) AS delivered_at", "'kept' AS action"
            )
        )


def upsert_chart_updates(
    history: KeyedTable, chart_updates: DataFrame, quarantine: KeyedTable
) -> None:
    """Upsert delivered chart entries. Only the affected date range is read, and no existing file is rewritten.

    ``action`` is relative to the initial download, so merging a delivery is idempotent.
    """
    valid_df = filter_ranked_records(
        filter_accepted_records(parse_and_quarantine_updates(chart_updates, quarantine))
    )
    in_date_range = F.col("snapshot_date").between(
        *valid_df.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    )
    history_df = history.read()
    existing_df = history_df.filter(in_date_range).select(*_KEY_COLUMNS, "action")
    changes_df = last_per_key(valid_df, _KEY_COLUMNS, _ORDER_COLUMNS).join(
        existing_df, _KEY_COLUMNS, "left"
    )
    action = F.when(F.col("action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    history.upsert(changes_df.withColumn("action", action).select(*history_df.columns))


@report
def merge_chart_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily deliveries, including corrections and late-arriving charts, into the chart history table."""
    chart_entries, chart_updates = read_tables(
        spark, data_dir, "chart_entries", "chart_updates"
    )
    history = open_chart_history(spark, output_path(spark, "chart-history"))
    initialize_history(history, chart_entries)
    upsert_chart_updates(
        history,
        chart_updates,
        open_line_quarantine(spark, output_path(spark, "rejected-lines")),
    )
    return history.read().select(
        "spotify_id",
        "country",
        "snapshot_date",
        "name",
        "daily_rank",
        "popularity",
        "action",
    )
