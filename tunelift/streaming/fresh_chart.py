"""Point-in-time classification of streaming events against the chart version current when each was received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import parse_date, utc_date
from tunelift.operators.joins import asof_join, lookup
from tunelift.records.charts import (
    Markets,
    filter_accepted_records,
    current_titles,
    filter_by_markets,
    parse_chart_lines,
)
from tunelift.records.events import valid_events
from tunelift.records.music import with_music_category
from tunelift.sources.tables import read_tables, stream_table
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.running import RunningJob, start_batches

# Versions are delivery timestamps in epoch microseconds. This sentinel sorts the downloaded chart before all of them.
_DOWNLOAD_VERSION = -(2**63)


class TitleVersions:
    """Versioned chart titles for the initial download and each delivery. CSV lines may arrive out of order.

    A delivery's titles are those that charted in a market on its UTC date or the day before, according to the
    download or any line delivered up to then. Every version also has one marker row with a null title.
    """

    def __init__(self, records: DataFrame, markets: Markets, job_dir: str):
        spark = records.sparkSession
        self._records = records
        self._markets = markets
        self.titles = KeyedTable(
            spark, f"{job_dir}/title-versions", ["version", "track_title"]
        )
        self._delivered = KeyedTable(
            spark, f"{job_dir}/delivered-titles", ["snapshot_date", "name", "since"]
        )
        if not self.titles.exists():
            initial_titles_df = current_titles(records, markets).union(
                spark.range(1).select(F.lit(None))
            )
            self.titles.upsert(
                initial_titles_df.select(
                    F.lit(_DOWNLOAD_VERSION).alias("version"), "track_title"
                )
            )

    def announced(self) -> DataFrame:
        """Return every ``version`` recorded so far."""
        return self.titles.read().filter("track_title IS NULL").select("version")

    def add(self, lines_df: DataFrame, min_version: int, batch_id: int) -> None:
        """Ingest ``csv_line`` rows with ``since >= min_version`` and recompute the versions from that point on."""
        entries_df = self._named_placings(
            filter_accepted_records(parse_chart_lines(lines_df))
        )
        self._delivered.upsert(entries_df.distinct(), batch_id)

        versions_df = (
            self.announced()
            .filter(F.col("version") >= min_version)
            .union(lines_df.select("since"))
            .distinct()
        )
        version_days_df = versions_df.withColumn(
            "day", utc_date(F.timestamp_micros("version"))
        )
        start_date, end_date = version_days_df.selectExpr(
            "string(date_sub(min(day), 1))", "string(max(day))"
        ).first()
        downloaded_df = self._named_placings(
            self._records.withColumn("since", F.lit(_DOWNLOAD_VERSION))
        )
        chart_date = parse_date("snapshot_date")
        title_days_df = (
            downloaded_df.unionByName(self._delivered.read())
            .filter(F.col("snapshot_date").between(start_date, end_date))
            .withColumn(
                "day", F.explode(F.array(chart_date, F.date_add(chart_date, 1)))
            )
            .groupBy("day", normalize_nfc("name").alias("track_title"))
            .agg(F.min("since").alias("since"))
        )
        titles_df = (
            lookup(title_days_df, version_days_df, ["day"])
            .filter("since <= version")
            .select(*self.titles.key)
        )
        self.titles.upsert(
            titles_df.union(versions_df.select("version", F.lit(None))), batch_id
        )

    def _named_placings(self, records: DataFrame) -> DataFrame:
        return (
            filter_by_markets(records, self._markets)
            .select(*self._delivered.key)
            .dropna()
        )


def _open_events(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{job_dir}/events", ["at", "event_no", "video_id"])


def read_classified_events(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the classified events with the ``chart_version`` used for each (null for the initial download)."""
    delivered_at = F.timestamp_micros(
        F.nullif("version", F.lit(_DOWNLOAD_VERSION))
    ).alias("chart_version")
    return (
        _open_events(spark, job_dir)
        .read()
        .select("event_no", "video_id", delivered_at, "music_category")
    )


def start_classifying(
    messages: DataFrame,
    chart_updates: DataFrame,
    records: DataFrame,
    markets: Markets,
    job_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Consume events and chart updates, and classify each event against the latest chart as of its arrival.

    Late or partial deliveries trigger reclassification of the events received since their delivery time.
    """
    events_table = _open_events(messages.sparkSession, job_dir)
    title_versions = TitleVersions(records, markets, job_dir)
    events_df = valid_events(messages).selectExpr(
        "unix_micros(received_at) AS at",
        "event_no",
        "video_id",
        "track_title",
        "has_track",
    )
    lines_df = chart_updates.selectExpr(
        "unix_micros(delivered_at) AS since", "csv_line"
    )

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            min_version = batch_df.agg(F.min("since")).first()[0]
            to_classify_df = batch_df.filter("since IS NULL").select(*events_df.columns)
            if min_version is not None:
                title_versions.add(
                    batch_df.filter("since IS NOT NULL").select(*lines_df.columns),
                    min_version,
                    batch_id,
                )
                if events_table.exists():
                    to_classify_df = to_classify_df.union(
                        events_table.read()
                        .filter(F.col("at") >= min_version)
                        .select(*events_df.columns)
                    ).distinct()
            versioned_df = asof_join(
                to_classify_df, title_versions.announced(), [], at="at", since="version"
            )
            in_version_range = F.col("version").between(
                *versioned_df.agg(F.min("version"), F.max("version")).first()
            )
            classified_df = with_music_category(
                versioned_df,
                title_versions.titles.read().filter(in_version_range),
                also_on=("version",),
            )
            events_table.upsert(classified_df.drop("title_normalized"), batch_id)

    return start_batches(
        events_df.unionByName(lines_df, allowMissingColumns=True),
        classify_batch,
        job_dir,
        interval,
    )


@report
def stream_classify_with_fresh_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each streaming event against the latest chart delivered as of its arrival."""
    job_dir = output_path(spark, "classifying")
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("upload_events", "chart_updates")
    )
    start_classifying(
        *streams, *read_tables(spark, data_dir, "chart_entries", "markets"), job_dir
    ).wait()
    return read_classified_events(spark, job_dir)
