"""Point-in-time readings of a video's cumulative view, like and comment counts."""

from pyspark.sql import Column, DataFrame

from tunelift.functions.times import MICROS_PER_HOUR, micros_between
from tunelift.operators.ranking import last_per_key

# A week after publication, the counts are stable enough to use as training labels.
SETTLED_HOURS = 168
READING_COUNTS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
}


def readings(video_stats: DataFrame) -> DataFrame:
    """Deduplicate readings with a valid view count by video and timestamp, keeping the highest ``reading_id``."""
    return last_per_key(
        video_stats.filter("view_count >= 0"), ["video_id", "read_at"], ["reading_id"]
    )


def latest_readings(video_stats: DataFrame) -> DataFrame:
    """Return each video's latest reading with a valid view count, without ``channel_id`` and ``reading_id``."""
    latest = last_per_key(
        video_stats.filter("view_count >= 0"), ["video_id"], ["read_at", "reading_id"]
    )
    return latest.drop("channel_id", "reading_id")


def is_settled(min_age_hours: int = SETTLED_HOURS) -> Column:
    """Return whether a reading was taken at least ``min_age_hours`` after publication."""
    return micros_between("published_at", "read_at") >= min_age_hours * MICROS_PER_HOUR


def join_settled_readings(
    uploads: DataFrame, video_stats: DataFrame, min_age_hours: int = SETTLED_HOURS
) -> DataFrame:
    """Join uploads to their latest reading, keeping those read at least ``min_age_hours`` after publication."""
    return uploads.join(latest_readings(video_stats), "video_id").filter(
        is_settled(min_age_hours)
    )
