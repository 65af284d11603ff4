"""The persisted training table, updated incrementally as metrics arrive for monitored uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import null_if_negative
from tunelift.records.history import METRICS, history_videos, get_valid_rows
from tunelift.records.music import read_classified_uploads
from tunelift.records.readings import READING_COUNTS, join_settled_readings
from tunelift.sources.schemas import EVENT_LAYOUT
from tunelift.sources.tables import read_tables
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import output_path

_METADATA_COLUMNS = [
    "line_no",
    "title",
    "description",
    "published_at",
    "channel_info",
    "music_track",
]


def open_training_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table: one row per video in the ``video_history`` schema, plus ``action`` (kept, updated or inserted)."""
    return KeyedTable(spark, path, ["video_id"])


def start_training_table(table: KeyedTable, video_history: DataFrame) -> None:
    """Initialize the table from the video history if it does not exist. Unknown counts are stored as null."""
    if table.exists():
        return
    videos = history_videos(
        video_history.withColumn("record", F.struct(*_METADATA_COLUMNS))
    )
    count_exprs = (f"{metric} AS video_n{metric}" for metric in METRICS)
    table.upsert(
        videos.selectExpr("video_id", "record.*", *count_exprs, "'kept' AS action")
    )


def merge_measured_uploads(table: KeyedTable, uploads: DataFrame) -> None:
    """Upsert classified uploads with their latest reading.

    For existing videos, only the counts known in the reading are overwritten. The merge is idempotent.
    """
    record_expr = f"""struct(
        event_no AS line_no, title, description, published_text AS published_at,
        struct({", ".join(EVENT_LAYOUT["channel_info"])}) AS channel_info, music_category AS music_track
    )"""
    changes = uploads.selectExpr(
        "video_id", f"{record_expr} AS upload", *READING_COUNTS.values()
    )
    merged = changes.join(table.read(), "video_id", "left").withColumn(
        "record",
        F.when(F.isnull("action"), F.col("upload")).otherwise(
            F.struct(*_METADATA_COLUMNS)
        ),
    )
    count_exprs = (
        F.coalesce(null_if_negative(count_column), f"video_n{metric}").alias(
            f"video_n{metric}"
        )
        for metric, count_column in READING_COUNTS.items()
    )
    action = F.when(F.col("action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    table.upsert(
        merged.select("video_id", "record.*", *count_exprs, action.alias("action"))
    )


@report
def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monitored uploads and their latest counts into the training table, so that the models can be retrained."""
    video_history, video_stats = read_tables(
        spark, data_dir, "video_history", "video_stats"
    )
    table = open_training_table(spark, output_path(spark, "training-table"))
    start_training_table(table, video_history)
    merge_measured_uploads(
        table,
        join_settled_readings(read_classified_uploads(spark, data_dir), video_stats),
    )
    count_exprs = (f"{metric} AS video_n{metric}" for metric in METRICS)
    return get_valid_rows(table.read()).selectExpr(
        "video_id",
        "channel_id",
        "published_at",
        "total_subscribers",
        "music_track",
        *count_exprs,
        "action",
    )
