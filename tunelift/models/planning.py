"""Recommend a publish day and music category for each channel's next upload, using the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import date_fields, utc_date
from tunelift.models.metric_models import MetricModels, predicted_count
from tunelift.models.training import load_saved_models
from tunelift.operators.grids import explode_literals
from tunelift.operators.ranking import last_per_key
from tunelift.records.history import METRICS
from tunelift.records.music import SCENARIOS, read_classified_uploads


def plan_next_uploads(classified_uploads: DataFrame, models: MetricModels) -> DataFrame:
    """Return the ``day`` and ``music_category`` that maximize the next short's prediction, per channel and metric.

    Candidates cover the seven days after the channel's latest upload and use its subscriber count at that time.
    Ties are broken by earliest day, then lowest category. ``gain`` is the ratio of the best prediction to
    ``predicted_as_before``, the baseline of repeating that upload's weekday and music category.
    """
    latest = last_per_key(
        classified_uploads.filter("channel_id IS NOT NULL"),
        ["channel_id"],
        ["published_at", "event_no"],
    )
    candidate_days = latest.select(
        "channel_id",
        "total_subscribers",
        "published_at",
        F.col("music_category").alias("music_before"),
        explode_literals(range(1, 8)).alias("days_ahead"),
    ).withColumn("day", F.date_add(utc_date("published_at"), "days_ahead"))
    candidates = (
        models.with_forecast(candidate_days.withColumns(date_fields("day")))
        .withColumn("music_category", explode_literals(SCENARIOS))
        .withColumn(
            "is_as_before", F.expr("days_ahead = 7 AND music_category = music_before")
        )
        .withColumns(
            {metric: predicted_count(metric, "music_category") for metric in METRICS}
        )
        .unpivot(
            ["channel_id", "day", "music_category", "is_as_before"],
            list(METRICS),
            "metric",
            "predicted",
        )
    )
    plans = candidates.groupBy("channel_id", "metric").agg(
        F.expr("min(struct(-predicted, day, music_category)) AS best"),
        F.max("predicted").alias("predicted_best"),
        F.expr("max(predicted) FILTER (WHERE is_as_before) AS predicted_as_before"),
    )
    gain = F.try_divide("predicted_best", "predicted_as_before").alias("gain")
    return plans.select(
        "channel_id",
        "metric",
        "best.day",
        "best.music_category",
        "predicted_best",
        "predicted_as_before",
        gain,
    )


@report
def next_upload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the day and music category with the best predicted performance for each channel's next short."""
    return plan_next_uploads(
        read_classified_uploads(spark, data_dir), load_saved_models(spark, data_dir)
    )
