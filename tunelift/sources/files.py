"""Read raw landing files: charts as CSV, and training data and API responses as JSON Lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.operators.joins import lookup
from tunelift.operators.ordered import sum_before, with_running_aggregates
from tunelift.sources.schemas import TABLE_SCHEMAS, TRAINING_SCHEMA
from tunelift.sources.tables import BATCH_BYTES
from tunelift.storage.workspace import materialized

FILES_BY_TIME = ("file_modification_time", "file_path")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text source with its file path, modification time and block offset."""
    return text_df.selectExpr(
        *(f"_metadata.{name}" for name in (*FILES_BY_TIME, "file_block_start")),
        "value AS line",
    )


def number_lines(
    raw_lines: DataFrame,
    file_order: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame] = materialized,
) -> DataFrame:
    """Add a 1-based ``line_no`` to the output of ``with_file_metadata``.

    The rows must come directly from the file scan; ``materialize`` pins their order. The lines need no
    sorting: each file block is read in order, so it only needs the line count of the preceding blocks.
    """
    block_keys = [*file_order, "file_block_start"]
    lines = materialize(raw_lines.withColumn("serial", F.monotonically_increasing_id()))
    blocks = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    offsets = with_running_aggregates(
        blocks, [], block_keys, n_before=sum_before("n_lines")
    )
    line_no = "n_before + (serial - first_serial) + 1 AS line_no"
    return lookup(lines, offsets, block_keys).selectExpr(line_no, *raw_lines.columns)


def read_numbered_lines(
    spark: SparkSession, path: str, file_pattern: str = "*"
) -> DataFrame:
    """Read all matching files under ``path`` and number their lines in file path order."""
    text_df = spark.read.text(
        path, pathGlobFilter=file_pattern, recursiveFileLookup=True
    )
    return number_lines(with_file_metadata(text_df), ["file_path"])


def read_chart_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV lines under ``path``, including headers. ``delivered_at`` is the file modification time."""
    lines = read_numbered_lines(spark, path, "*.csv")
    return lines.selectExpr(
        "line_no",
        "file_modification_time AS delivered_at",
        "file_path",
        "line AS csv_line",
    )


def read_training_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read nested JSON Lines with the ``video_history`` schema.

    The result is materialized so that each line is parsed only once. Malformed lines produce null fields.
    """
    lines = read_numbered_lines(spark, path).filter(F.trim("line") != "")
    return materialized(
        lines.select("line_no", F.inline(F.array(F.from_json("line", TRAINING_SCHEMA))))
    )


def read_responses(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one response type from the JSON Lines files in ``<landing_dir>/<name>``.

    A malformed line has a null status, so the jobs treat it as a failed response.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).json(f"{landing_dir}/{name}")


def stream_responses(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream the same data as ``read_responses``, picking up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.json(f"{landing_dir}/{name}")
