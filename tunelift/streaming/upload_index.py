"""A keyed index of classified uploads that counts each video's events exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.records.charts import current_titles
from tunelift.records.events import valid_events
from tunelift.records.music import with_music_category
from tunelift.sources.tables import TableFiles, read_tables
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import materialized, output_path
from tunelift.streaming.running import RunningJob, start_batches


def open_upload_index(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the index table maintained by ``start_upload_index``."""
    return KeyedTable(spark, f"{job_dir}/index", ["video_id"])


def start_upload_index(
    messages: DataFrame, titles: DataFrame, job_dir: str, interval: str | None = None
) -> RunningJob:
    """Start a stream that upserts each video's latest event, music category, event count and first arrival time.

    Counts are held in streaming state and only cumulative totals are upserted, so writes are
    idempotent: replaying a micro-batch cannot double-count events.
    """
    index = open_upload_index(messages.sparkSession, job_dir)
    video_aggregates = (
        valid_events(messages)
        .groupBy("video_id")
        .agg(
            F.max(
                F.struct("event_no", "title", "channel_id", "track_title", "has_track")
            ).alias("latest"),
            F.count("*").alias("n_events"),
            F.min("received_at").alias("first_received_at"),
        )
    )

    def classify_and_upsert(batch_df: DataFrame, batch_id: int) -> None:
        classified = with_music_category(batch_df.select("*", "latest.*"), titles)
        columns = [
            "video_id",
            "event_no",
            "title",
            "channel_id",
            "music_category",
            "n_events",
            "first_received_at",
        ]
        index.upsert(classified.select(*columns), batch_id)

    return start_batches(video_aggregates, classify_and_upsert, job_dir, interval)


@report
def resume_index_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from the event log in micro-batches, stopping and restarting the stream after the first file."""
    titles = materialized(
        current_titles(*read_tables(spark, data_dir, "chart_entries", "markets"))
    )
    job_dir = output_path(spark, "upload-index")
    event_log = TableFiles(spark, data_dir, "upload_events", 3, f"{job_dir}/log")
    for messages in (event_log.stream(only=event_log.names[:1]), event_log.stream()):
        start_upload_index(messages, titles, job_dir).wait()
    return open_upload_index(spark, job_dir).read()
