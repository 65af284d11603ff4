"""Exactly-once writes for micro-batches that may be replayed after a failure."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tunelift.storage import folders

# Set by Spark while a micro-batch is running. The query ID is stable across restarts from the same checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a name for the current micro-batch that is unique across streaming queries."""
    return f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}/{batch_id}"


def drain_batch(batch_df: DataFrame) -> None:
    """Consume a replayed batch without writing it, since a stateful query only commits state when the batch is read."""
    batch_df.write.format("noop").mode("append").save()


def append_idempotently(
    batch_df: DataFrame,
    output_dir: str,
    batch_id: int,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Append a micro-batch to a directory of plain files exactly once, for streams with multiple sinks.

    Files are written to a hidden staging directory, committed with a marker file, and then moved into
    place. A replayed batch only moves the files that earlier attempts left in staging.
    """
    spark = batch_df.sparkSession
    commit_marker = f"{output_dir}/_batches/{batch_name(spark, batch_id)}.json"
    if folders.exists(spark, commit_marker):
        drain_batch(batch_df)
    else:
        staging_subdir = f"_batches/{uuid.uuid4().hex}"
        batch_df.write.options(**options).save(
            f"{output_dir}/{staging_subdir}", file_format
        )
        folders.create_json_file(spark, commit_marker, {"staged": staging_subdir})
    # The first batch always produces a file, even if empty, so that downstream streams create their outputs too.
    staging_dir = (
        f"{output_dir}/{folders.read_json_file(spark, commit_marker)['staged']}"
    )
    folders.move_data_files(spark, staging_dir, output_dir, even_empty=batch_id == 0)
