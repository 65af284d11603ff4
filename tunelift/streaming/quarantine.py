"""Validate messages and quarantine those that cannot be scored."""

from pyspark.sql import DataFrame, SparkSession

from tunelift.catalog import report
from tunelift.records.events import decode_messages
from tunelift.sources.tables import stream_table
from tunelift.storage.batches import append_idempotently
from tunelift.storage.workspace import cached, output_path
from tunelift.streaming.running import RunningJob, start_batches


def filter_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, with the rejection reason and raw payload."""
    return decoded.filter("reason IS NOT NULL").select(
        "event_no", "received_at", "reason", "payload"
    )


def start_screening(
    messages: DataFrame, job_dir: str, interval: str | None = None
) -> RunningJob:
    """Append every message to either ``<job_dir>/valid`` or ``<job_dir>/quarantine``."""

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_idempotently(
                batch.filter("reason IS NULL").drop("payload", "reason"),
                f"{job_dir}/valid",
                batch_id,
            )
            append_idempotently(
                filter_invalid_messages(batch), f"{job_dir}/quarantine", batch_id
            )

    return start_batches(decode_messages(messages), route_batch, job_dir, interval)


@report
def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be scored so that they do not fail a stream."""
    job_dir = output_path(spark, "screening")
    start_screening(stream_table(spark, data_dir, "upload_events"), job_dir).wait()
    return spark.read.parquet(f"{job_dir}/quarantine")
