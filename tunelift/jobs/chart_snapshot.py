"""Chart job: publish the currently charting songs for the scoring jobs to match against."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import format_timestamp
from tunelift.records.charts import (
    Markets,
    filter_accepted_records,
    parse_chart_headers,
    chart_snapshot,
    parse_by_header,
    rejected_lines,
)
from tunelift.sources.files import read_chart_lines
from tunelift.sources.schemas import CHART_FIELDS, TABLE_SCHEMAS
from tunelift.sources.tables import read_tables
from tunelift.storage import folders
from tunelift.storage.versions import VersionedFolder, publish_table
from tunelift.storage.workspace import IntermediateTables, output_path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot from a versioned folder or a single JSON Lines file."""
    is_file = folders.exists(spark, path) and not folders.is_folder(spark, path)
    location = path if is_file else VersionedFolder(spark, path).location()
    return spark.read.schema(TABLE_SCHEMAS["chart_entries"]).json(location)


def publish_snapshot(
    records: DataFrame,
    markets: Markets,
    snapshot_dir: str,
    today: date | None = None,
    order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Publish a new snapshot as JSON Lines and return it. On failure, raise and leave the previous one current."""
    snapshot = chart_snapshot(records, markets, today, order).select(
        "line_no", *CHART_FIELDS
    )
    VersionedFolder(records.sparkSession, snapshot_dir).publish(
        snapshot.write.option("ignoreNullFields", False).json
    )
    return read_snapshot(records.sparkSession, snapshot_dir)


def describe_rejected_files(files: DataFrame, max_files: int = 10) -> str:
    """Format the latest rejected files and their ``problem`` for an error message. Empty if there are none."""
    latest = (
        files.filter("problem IS NOT NULL")
        .orderBy(F.desc("delivered_at"), "file_path")
        .limit(max_files)
    )
    rows = latest.select(
        "file_path", format_timestamp("delivered_at"), "problem"
    ).collect()
    return " and ".join(
        f"{path} of {delivered_at} ({problem})" for path, delivered_at, problem in rows
    )


def refresh_from_csv(
    spark: SparkSession,
    csv_dir: str,
    markets: Markets,
    snapshot_dir: str,
    rejects_dir: str,
    today: date | None = None,
) -> DataFrame:
    """Publish a snapshot from the CSV files under ``csv_dir``, parsing each with its own header.

    The files form a single download. Raises ``ValueError`` if any header is invalid or there are no valid records.
    """
    lines = read_chart_lines(spark, csv_dir)
    with IntermediateTables() as staging:
        headers = staging.write(parse_chart_headers(lines))
        parsed = staging.write(parse_by_header(lines, headers))
        publish_table(rejected_lines(parsed), rejects_dir)
        if rejection_summary := describe_rejected_files(headers):
            raise ValueError(
                f"the snapshot was not replaced because of {rejection_summary}"
            )
        records = filter_accepted_records(parsed)
        if records.isEmpty():
            raise ValueError(
                f"no chart records under {csv_dir}; the snapshot was not replaced"
            )
        return publish_snapshot(records, markets, snapshot_dir, today)


@report
def prepare_chart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the chart to the configured markets and the last two days, deduplicate by song and publish it."""
    return publish_snapshot(
        *read_tables(spark, data_dir, "chart_entries", "markets"),
        output_path(spark, "snapshot"),
    )
