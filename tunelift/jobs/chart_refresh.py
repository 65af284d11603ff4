"""Refresh the chart snapshot from delivered CSV files, parsing each with its own header."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import parse_date, utc_date
from tunelift.jobs.chart_snapshot import describe_rejected_files, publish_snapshot
from tunelift.operators.joins import lookup
from tunelift.operators.ordered import (
    sum_before,
    with_row_index,
    with_running_aggregates,
)
from tunelift.records.charts import (
    FILE_KEYS,
    Markets,
    filter_accepted_records,
    parse_chart_headers,
    chart_snapshot,
    filter_by_markets,
    parse_by_header,
    rejected_lines,
)
from tunelift.sources.tables import read_tables
from tunelift.storage.versions import publish_table
from tunelift.storage.workspace import IntermediateTables, output_path

logger = logging.getLogger(__name__)

# Snapshot version (the "turn" column) of the initial download. Accepted files are numbered from 0.
_INITIAL_VERSION = -1


def refresh_by_header(
    lines: DataFrame,
    base_chart: DataFrame,
    markets: Markets,
    snapshot_dir: str,
    job_dir: str,
) -> DataFrame:
    """Apply the files in delivery order and publish the snapshot as of the last accepted file.

    Each file's delivery date is the as-of date of its snapshot. A rejected file changes nothing and is logged
    as a failed refresh. Rejected lines are written to ``<job_dir>/rejected-lines``. Returns one row per file,
    also published to ``<job_dir>/refreshes``, with its ``problem`` and counts of records and songs added and removed.
    """
    with IntermediateTables() as staging:
        headers = staging.write(parse_chart_headers(lines))
        parsed = staging.write(parse_by_header(lines, headers))
        publish_table(rejected_lines(parsed), f"{job_dir}/rejected-lines")
        if rejection_summary := describe_rejected_files(headers):
            logger.error("The chart was not refreshed from %s", rejection_summary)

        accepted = headers.filter("problem IS NULL").select(
            *FILE_KEYS, utc_date("delivered_at").alias("day")
        )
        versions = staging.write(with_row_index(accepted, [], FILE_KEYS, "turn"))
        # Base chart records have a null delivery time, so they sort first.
        records = base_chart.unionByName(
            filter_accepted_records(parsed), allowMissingColumns=True
        )
        publish_snapshot(
            records,
            markets,
            snapshot_dir,
            versions.agg(F.max("day")).first()[0],
            [*FILE_KEYS, "line_no"],
        )

        n_rejected = F.count_if(~F.col("is_accepted")).alias("n_rejected")
        record_counts = parsed.groupBy(*FILE_KEYS).agg(
            F.count("*").alias("n_records"), n_rejected
        )
        changes = _count_song_changes(
            _songs_by_version(base_chart, records, markets, versions)
        )
        return publish_table(
            _summarize_files(headers, record_counts, changes), f"{job_dir}/refreshes"
        )


def _songs_by_version(
    base_chart: DataFrame, records: DataFrame, markets: Markets, versions: DataFrame
) -> DataFrame:
    """Return the song IDs in every snapshot version without building the snapshots sequentially."""
    first_day, last_day = versions.selectExpr(
        "string(date_sub(min(day), 1))", "string(max(day))"
    ).first()
    chart_date = parse_date("snapshot_date")
    song_days = (
        filter_by_markets(
            records.filter(F.col("snapshot_date").between(first_day, last_day)), markets
        )
        .withColumn("day", F.explode(F.array(chart_date, F.date_add(chart_date, 1))))
        .groupBy("day", "spotify_id")
        .agg(F.min(F.struct(*FILE_KEYS)).alias("since"))
    )
    refreshed = (
        lookup(song_days, versions, ["day"])
        .filter(F.col("since") <= F.struct(*FILE_KEYS))
        .select("turn", "spotify_id")
    )
    return refreshed.union(
        chart_snapshot(base_chart, markets).select(
            F.lit(_INITIAL_VERSION), "spotify_id"
        )
    )


def _count_song_changes(songs: DataFrame) -> DataFrame:
    deltas = songs.selectExpr(
        "spotify_id", "stack(2, turn, 1, turn + 1, -1) AS (turn, sign)"
    )
    by_song = deltas.groupBy("turn", "spotify_id").agg(
        F.max("sign").alias("now"), F.sum("sign").alias("change")
    )
    conditions = {
        "n_songs": "now > 0",
        "n_entered": "change > 0",
        "n_left": "change < 0",
    }
    return by_song.groupBy("turn").agg(
        *(F.expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items())
    )


def _summarize_files(
    headers: DataFrame, record_counts: DataFrame, changes: DataFrame
) -> DataFrame:
    files = headers.select(
        *FILE_KEYS, "problem", F.isnull("problem").alias("is_accepted")
    )
    accepted_flag = F.col("is_accepted").cast("int")
    versioned = with_running_aggregates(
        files, [], FILE_KEYS, turn=sum_before(accepted_flag)
    ).withColumn("turn", F.col("turn") + accepted_flag - 1)
    summary = (
        lookup(
            lookup(versioned, record_counts, FILE_KEYS, "left"),
            changes,
            ["turn"],
            "left",
        )
        .fillna(0)
        .drop("turn")
    )
    return summary.withColumns(
        {name: F.col(name) * accepted_flag for name in ("n_entered", "n_left")}
    )


@report
def refresh_chart_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot from each delivered file using its header, rejecting files with an invalid header."""
    updates, base_chart, markets = read_tables(
        spark, data_dir, "chart_updates", "chart_entries", "markets"
    )
    job_dir = output_path(spark, "chart-refresh")
    lines = updates.withColumn("file_path", F.lit("chart_updates"))
    return refresh_by_header(
        lines, base_chart, markets, f"{job_dir}/snapshot", job_dir
    ).drop("file_path", "problem")
