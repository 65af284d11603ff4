"""Track when videos reach view milestones, based on the stream of cumulative view counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.operators.grids import explode_literals
from tunelift.sources.tables import stream_table
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import output_path
from tunelift.streaming.running import RunningJob, start_batches

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)


def open_milestones(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table maintained by ``start_milestones``."""
    return KeyedTable(spark, f"{job_dir}/milestones", ["video_id", "milestone"])


def start_milestones(
    video_stats: DataFrame,
    job_dir: str,
    interval: str | None = None,
    milestones: Sequence[int] = MILESTONES,
) -> RunningJob:
    """Upsert each video's earliest reading at or above each milestone, including late-arriving readings."""
    reached = video_stats.withColumn("milestone", explode_literals(milestones)).filter(
        "view_count >= milestone"
    )
    earliest_readings = reached.groupBy("video_id", "milestone").agg(
        F.min(F.struct("read_at", "reading_id", "channel_id", "view_count")).alias(
            "first"
        )
    )
    records = earliest_readings.selectExpr(
        "video_id",
        "bigint(milestone) AS milestone",
        "first.channel_id",
        "first.read_at AS reached_at",
        "first.view_count",
    )
    return start_batches(
        records,
        open_milestones(video_stats.sparkSession, job_dir).upsert,
        job_dir,
        interval,
    )


@report
def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each video first reaches 1,000, 10,000, 100,000 and 1,000,000 views."""
    job_dir = output_path(spark, "milestones")
    start_milestones(stream_table(spark, data_dir, "video_stats"), job_dir).wait()
    return open_milestones(spark, job_dir).read()
