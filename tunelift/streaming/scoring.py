"""The scoring stream: classify each upload's music, predict its metrics and index the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.jobs.chart_snapshot import publish_snapshot, read_snapshot
from tunelift.models.metric_models import ModelStore
from tunelift.models.scores import score_uploads
from tunelift.models.training import trained_model_store
from tunelift.records.charts import distinct_titles
from tunelift.records.events import decode_messages, latest_events
from tunelift.session import run_concurrently
from tunelift.sources.tables import read_tables, table_path
from tunelift.sources.topics import FolderTopic
from tunelift.storage.index import Index, open_index
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.quarantine import filter_invalid_messages
from tunelift.streaming.running import RunningJob, start_batches

# Columns stored in the index in addition to the 29 scored columns.
METADATA_COLUMNS = ("channel_id", "channel_name", "event_no", "model_version")


def open_scoring_quarantine(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the scoring stream's quarantine table. Event numbers from Kafka may repeat, hence the composite key."""
    return KeyedTable(
        spark, f"{job_dir}/quarantine", ["event_no", "received_at", "payload"]
    )


def start_scoring(
    messages: DataFrame,
    snapshot_dir: str,
    models: ModelStore,
    index: Index,
    job_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Score messages and upsert them into the index, using the current snapshot and models for each batch."""
    spark = messages.sparkSession
    quarantine = open_scoring_quarantine(spark, job_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        version = models.version()
        titles = distinct_titles(read_snapshot(spark, snapshot_dir))
        with cached(batch):
            scored = score_uploads(
                latest_events(batch.filter("reason IS NULL")),
                titles,
                models.load(version),
            )
            index.upsert(scored.withColumn("model_version", F.lit(version)), batch_id)
            if not quarantine.exists() or not filter_invalid_messages(batch).isEmpty():
                quarantine.upsert(filter_invalid_messages(batch), batch_id)

    # Decoding dominates the cost. Without repartitioning, it would get only one task per row group or Kafka partition.
    repartitioned = messages.repartition("event_no", "payload")
    # Each batch is cached, so prune unused data. The payload is only needed for quarantined messages.
    decoded = decode_messages(repartitioned).drop(
        "message_key", "music_status", "track_album", "track_release_date"
    )
    pruned = decoded.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )
    return start_batches(pruned, score_batch, job_dir, interval)


def index_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the full event log as a topic, then score and index it using the current chart and saved models."""
    snapshot_dir = output_path(spark, "snapshot")
    job_dir = output_path(spark, "scoring")
    chart_job = partial(
        publish_snapshot,
        *read_tables(spark, data_dir, "chart_entries", "markets"),
        snapshot_dir,
    )
    _, models = run_concurrently(
        spark, chart_job, partial(trained_model_store, spark, data_dir)
    )
    index = open_index(spark, output_path(spark, "index"))
    messages = FolderTopic(table_path(data_dir, "upload_events")).subscribe(
        spark, job_dir, "earliest"
    )
    start_scoring(messages, snapshot_dir, models, index, job_dir).wait()
    return index.read()


@report
def score_upload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event, classify its music and predict views, likes and comments under every music scenario."""
    return index_event_log(spark, data_dir).drop(*METADATA_COLUMNS)
