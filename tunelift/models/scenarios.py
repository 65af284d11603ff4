"""Reports on the saved models: predicted music uplift, feature importance and Shapley attributions."""

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import utc_date_fields
from tunelift.models.metric_models import MetricModels, predicted_count, predicted_log
from tunelift.models.training import load_saved_models
from tunelift.records.events import uploads
from tunelift.records.history import FEATURES, METRICS, history_videos, get_valid_rows
from tunelift.records.music import NO_MUSIC, SCENARIOS
from tunelift.sources.tables import read_table

# Baseline feature values for Shapley attribution. The baseline video has no music.
BASELINE_VIDEO = {
    "size": {"total_subscribers": 10_000},
    "timing": {"year": 2024, "month": 6, "day_of_week": 4},
}


def sum_scenarios(videos: DataFrame, models: MetricModels) -> DataFrame:
    """Sum each scenario's predictions by channel and metric, and compute uplift as the ratio to no music."""
    dated_videos = videos.filter("channel_id IS NOT NULL").withColumns(
        utc_date_fields("published_at")
    )
    totals = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("n_uploads"),
            *(
                F.sum(predicted_count(metric, music)).alias(f"predicted_{name}")
                for music, name in SCENARIOS.items()
            ),
        )
        for metric in METRICS
    )
    channel_totals = (
        models.with_forecast(dated_videos)
        .groupBy("channel_id")
        .agg(F.array(*totals).alias("totals"))
    )
    uplifts = {
        f"uplift_{kind}": F.try_divide(f"predicted_music_{kind}", "predicted_no_music")
        for kind in ("base", "top")
    }
    return channel_totals.select("channel_id", F.inline("totals")).withColumns(uplifts)


@report
def scenario_uplift_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's predicted uplift from adding non-chart or chart music."""
    return sum_scenarios(
        uploads(read_table(spark, data_dir, "upload_events")),
        load_saved_models(spark, data_dir),
    )


def rank_feature_importance(train_df: DataFrame, models: MetricModels) -> DataFrame:
    """Rank each model's features by importance: their share of the squared error reduction across all splits."""
    entries = []
    for metric, model in models.pipelines.items():
        importances = model.stages[-1].featureImportances.toArray()
        for rank, idx in enumerate(
            sorted(range(len(FEATURES)), key=lambda i: -importances[i]), start=1
        ):
            entries.append(
                f"'{metric}', '{FEATURES[idx]}', {idx}, {metric}, {float(importances[idx])!r}D, {rank}"
            )
    label_counts = train_df.agg(
        *(F.count(metric).alias(metric) for metric in models.pipelines)
    )
    columns = "metric, feature, feature_index, n_training, importance, position"
    return label_counts.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})"
    )


@report
def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the importance of the five features in each saved model."""
    return rank_feature_importance(
        get_valid_rows(read_table(spark, data_dir, "video_history")),
        load_saved_models(spark, data_dir),
    )


def attribute_views(videos: DataFrame, models: MetricModels) -> DataFrame:
    """Compute exact Shapley values of size, timing and music for each video's predicted log views.

    The value of a coalition of these feature groups is the model's output when its features come from
    the video and all other features come from ``BASELINE_VIDEO``.
    """
    feature_groups = (*BASELINE_VIDEO, "music")
    values = {}
    for coalition in (
        c
        for size in range(len(BASELINE_VIDEO) + 1)
        for c in combinations(BASELINE_VIDEO, size)
    ):
        forecast_col = "_".join(("forecast", *coalition))
        baselines = (
            features
            for group, features in BASELINE_VIDEO.items()
            if group not in coalition
        )
        videos = models.with_forecast(
            videos,
            forecast_col,
            **{
                name: value
                for features in baselines
                for name, value in features.items()
            },
        )
        values[frozenset(coalition)] = predicted_log("views", NO_MUSIC, forecast_col)
        values[frozenset((*coalition, "music"))] = predicted_log(
            "views", "music_track", forecast_col
        )

    def shapley_value(group: str):
        coalitions = (c for c in values if group not in c)
        n = len(feature_groups)
        return sum(
            (values[c | {group}] - values[c]) / (n * comb(n - 1, len(c)))
            for c in coalitions
        )

    return videos.select(
        "video_id",
        F.col("music_track").alias("music_category"),
        values[frozenset()].alias("baseline_log"),
        *(shapley_value(group).alias(f"from_{group}") for group in feature_groups),
        values[frozenset(feature_groups)].alias("predicted_log"),
    )


@report
def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each video's predicted views to channel size, timing and music."""
    return attribute_views(
        history_videos(read_table(spark, data_dir, "video_history")),
        load_saved_models(spark, data_dir),
    )
