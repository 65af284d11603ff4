"""Reports on video duration and music recognition responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.operators.joins import lookup
from tunelift.records.responses import (
    MAX_SHORT_SECONDS,
    latest_responses,
    lengths,
    parse_recognitions,
)
from tunelift.sources.schemas import TRACK_FIELDS
from tunelift.sources.tables import read_table


def classify_recognitions(recognition_responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome and track; ``is_latest`` flags each video's latest response."""
    latest_ids = recognition_responses.groupBy("video_id").agg(
        F.max("response_id").alias("latest_id")
    )
    return lookup(
        parse_recognitions(recognition_responses).distinct(), latest_ids, ["video_id"]
    ).selectExpr(
        "response_id",
        "video_id",
        "music_status AS outcome",
        *(f"track_{name} AS {name}" for name in TRACK_FIELDS),
        "error_code",
        "response_id = latest_id AS is_latest",
    )


@report
def recognition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each music recognition response as recognized, no match or failed."""
    return classify_recognitions(read_table(spark, data_dir, "recognition_responses"))


def extract_video_durations(
    video_responses: DataFrame, max_seconds: int = MAX_SHORT_SECONDS
) -> DataFrame:
    """Return each video's duration from its latest valid response; ``is_short`` is false if it is unknown."""
    response_counts = video_responses.groupBy("video_id").agg(
        F.count_distinct("response_id").alias("n_responses")
    )
    latest_durations = latest_responses(lengths(video_responses)).drop("response_id")
    is_short = F.coalesce(F.col("duration_seconds") <= max_seconds, F.lit(False))
    return response_counts.join(latest_durations, "video_id", "left").withColumn(
        "is_short", is_short
    )


@report
def video_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video's ISO-8601 duration to seconds and flag whether it is a short."""
    return extract_video_durations(read_table(spark, data_dir, "video_responses"))
