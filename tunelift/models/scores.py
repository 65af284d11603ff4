"""Upload scoring, with output in the schema used by the index and the dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import utc_date_fields, utc_time_fields
from tunelift.models.metric_models import MetricModels, predicted_count
from tunelift.records.history import METRICS
from tunelift.records.music import SCENARIOS, with_music_category


def score_uploads(
    videos: DataFrame, titles: DataFrame, models: MetricModels
) -> DataFrame:
    """Return the 29 scoring columns for each upload, followed by its channel columns and ``event_no``.

    Each metric is predicted for the three music scenarios; ``chosen`` is the upload's actual scenario.
    """
    datetime_cols = {
        **utc_date_fields("published_at"),
        **utc_time_fields("published_at"),
    }
    scenarios = {name: music for music, name in SCENARIOS.items()} | {
        "chosen": "music_category"
    }
    return models.with_forecast(
        with_music_category(videos, titles).withColumns(datetime_cols)
    ).select(
        "video_id",
        "title",
        "description",
        F.col("published_text").alias("published_at"),
        "total_subscribers",
        "total_views",
        F.col("track_title").alias("music_track_title"),
        F.col("track_artist").alias("music_track_artist"),
        *datetime_cols,
        F.col("title_normalized").alias("music_track_title_normalized"),
        normalize_nfc("track_artist").alias("music_track_artist_normalized"),
        F.col("music_category").alias("music_track"),
        *(
            predicted_count(metric, music).alias(f"predicted_{metric}_{name}")
            for name, music in scenarios.items()
            for metric in METRICS
        ),
        "channel_id",
        "channel_name",
        "event_no",
    )
