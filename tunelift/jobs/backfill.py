"""Batch scoring of historical videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.models.metric_models import MetricModels, predicted_count
from tunelift.models.training import load_saved_models
from tunelift.operators.grids import explode_literals
from tunelift.records.history import METRICS, history_videos
from tunelift.records.music import SCENARIOS
from tunelift.sources.tables import read_table
from tunelift.storage.versions import publish_table
from tunelift.storage.workspace import output_path


def backfill_scores(
    video_history: DataFrame, models: MetricModels, scores_dir: str
) -> DataFrame:
    """Overwrite and return the scores table, with one row per historical video and music scenario."""
    scenarios = models.with_forecast(history_videos(video_history)).withColumn(
        "scenario", explode_literals(SCENARIOS)
    )
    scores = scenarios.select(
        "video_id",
        "scenario",
        "channel_id",
        (F.col("scenario") == F.col("music_track")).alias("is_actual"),
        *(
            predicted_count(metric, "scenario").alias(f"predicted_{metric}")
            for metric in METRICS
        ),
    )
    return publish_table(scores, scores_dir)


@report
def backfill_scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict views, likes and comments for each historical video under each music scenario."""
    video_history = read_table(spark, data_dir, "video_history")
    return backfill_scores(
        video_history,
        load_saved_models(spark, data_dir),
        output_path(spark, "scenario-scores"),
    )
