"""Streaming deduplication by key."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tunelift.catalog import report
from tunelift.records.events import valid_events
from tunelift.sources.tables import stream_table
from tunelift.storage.workspace import output_path
from tunelift.streaming.running import RunningJob, start_appending


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, from the first micro-batch that contains it.

    Spark's streaming deduplication shuffles every duplicate to the task that owns the key. To limit skew,
    each Arrow batch is deduplicated first, which reduces a hot key's rows about a thousandfold.
    """
    keys = list(keys)

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("_row", "min")])["_row_min"]
                .combine_chunks()
            )

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(keys)


def start_upload_dedup(
    messages: DataFrame, job_dir: str, interval: str | None = None
) -> RunningJob:
    """Append the first valid event of each video to ``<job_dir>/uploads``. Deduplication state never expires."""
    events_df = valid_events(messages).select(
        "video_id", "event_no", "channel_id", "published_at", "title"
    )
    return start_appending(
        deduplicate_stream(events_df, ["video_id"]), job_dir, "uploads", interval
    )


@report
def stream_dedup_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream so each video is emitted exactly once, even if it is replayed."""
    job_dir = output_path(spark, "dedup")
    start_upload_dedup(stream_table(spark, data_dir, "upload_events"), job_dir).wait()
    return spark.read.parquet(f"{job_dir}/uploads")
