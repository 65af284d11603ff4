"""Late-arriving event analysis for choosing a watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import MICROS_PER_SECOND, micros_between
from tunelift.operators.ordered import max_before, with_running_aggregates
from tunelift.records.events import valid_events
from tunelift.sources.tables import read_table

WATERMARK_DELAYS_SECONDS = (0, 60, 600, 3600, 86400, 604800)


def count_late_events(
    events: DataFrame, allowed_seconds: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """For each watermark delay, count the dropped events and the videos that would lose all their events.

    Lateness is how far an event's ``published_at`` lags the maximum among previously received events.
    """
    arrivals = events.select("received_at", "event_no", "video_id", "published_at")
    with_running_max = with_running_aggregates(
        arrivals, [], ["received_at", "event_no"], newest=max_before("published_at")
    )
    lateness = zero_if_null(micros_between("published_at", "newest"))
    video_counts = with_running_max.groupBy("video_id").agg(
        F.count("*").alias("n_events"),
        *(
            F.count_if(lateness > seconds * MICROS_PER_SECOND).alias(f"late_{seconds}")
            for seconds in allowed_seconds
        ),
    )
    totals = (
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            zero_if_null(F.sum("n_events")).alias("n_events"),
            zero_if_null(F.sum(f"late_{seconds}")).alias("n_late"),
            F.count_if(F.col(f"late_{seconds}") == F.col("n_events")).alias(
                "n_videos_lost"
            ),
        )
        for seconds in allowed_seconds
    )
    return video_counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


@report
def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data a stream would drop under each candidate watermark delay."""
    return count_late_events(valid_events(read_table(spark, data_dir, "upload_events")))
