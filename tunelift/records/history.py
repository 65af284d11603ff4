"""Validate and prepare the training data: historical shorts and their engagement metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.functions import evaluate_once
from tunelift.functions.numbers import null_if_negative
from tunelift.functions.times import MICROS_PER_HOUR, utc_date_fields, parse_timestamp
from tunelift.operators.ranking import last_per_key

METRICS = ("views", "likes", "comments")
FEATURES = ("total_subscribers", "year", "month", "day_of_week", "music_track")
HOLDOUT_HOURS = 90 * 24


def validate_history(video_history: DataFrame) -> DataFrame:
    """Flatten each row and add its features, its metrics (null if negative) and any validation error as ``problem``."""
    reject_reason_sql = """
        CASE WHEN published_at IS NULL THEN 'bad_published_at'
             WHEN total_subscribers IS NULL OR total_subscribers < 0 THEN 'bad_subscribers'
             WHEN music_track IS NULL OR music_track NOT IN (0, 1, 2) THEN 'bad_music_track'
        END
    """
    counts = {metric: null_if_negative(f"video_n{metric}") for metric in METRICS}
    flattened = video_history.select("*", "channel_info.*")
    parsed = flattened.withColumn(
        "published_at", evaluate_once(parse_timestamp("published_at"))
    )
    validated = parsed.withColumns(
        {
            **counts,
            **utc_date_fields("published_at"),
            "problem": F.expr(reject_reason_sql),
        }
    )
    return validated.drop("channel_info", *(f"video_n{metric}" for metric in METRICS))


def get_valid_rows(video_history: DataFrame) -> DataFrame:
    """Return rows where all five features are valid. Duplicate and null video IDs are kept."""
    return validate_history(video_history).filter("problem IS NULL").drop("problem")


def history_videos(video_history: DataFrame) -> DataFrame:
    """Return the last valid row with a non-null view count for each video."""
    with_views = get_valid_rows(video_history).filter(
        "video_id IS NOT NULL AND views IS NOT NULL"
    )
    return last_per_key(with_views, ["video_id"], ["line_no"])


def unpivot_metrics(videos: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the metrics into rows of ``id_columns``, ``metric`` and ``value``, dropping null values."""
    return videos.unpivot(list(id_columns), list(METRICS), "metric", "value").filter(
        "value IS NOT NULL"
    )


def split_by_time(
    videos: DataFrame, hours: int = HOLDOUT_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Return a (train, holdout) split, holding out videos published less than ``hours`` before the latest one."""
    published_micros = F.unix_micros("published_at")
    cutoff = (
        videos.agg(F.max(published_micros)).first()[0] or 0
    ) - hours * MICROS_PER_HOUR
    return videos.filter(published_micros <= cutoff), videos.filter(
        published_micros > cutoff
    )
