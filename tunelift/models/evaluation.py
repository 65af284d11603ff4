"""Holdout evaluation and prediction monitoring for the metric models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import utc_date_fields, utc_date, week_start
from tunelift.models.boosting import TreeSettings
from tunelift.models.metric_models import MetricModels, predicted_count, predicted_log
from tunelift.models.training import load_saved_models
from tunelift.records.history import FEATURES, METRICS, history_videos, split_by_time
from tunelift.records.music import read_classified_uploads
from tunelift.records.readings import join_settled_readings
from tunelift.sources.tables import read_table
from tunelift.storage.versions import publish_table
from tunelift.storage.workspace import checkpointed, materialized, output_path


def split_train_holdout(video_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split video features and metric counts into a training set and a holdout set covering the last 90 days."""
    videos = history_videos(video_history).select(
        "video_id", "published_at", *FEATURES, *METRICS
    )
    return split_by_time(materialized(videos))


def predict_holdout(
    video_history: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the actual, baseline (training mean) and predicted log count per holdout video and non-null metric."""
    training, holdout = split_train_holdout(video_history)
    means = training.agg(
        *(F.avg(F.log1p(metric)).alias(metric) for metric in METRICS)
    ).first()
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.log1p(metric).alias("actual_log"),
            F.lit(means[metric]).alias("baseline_log"),
            predicted_log(metric).alias("predicted_log"),
        )
        for metric in METRICS
    )
    scored = MetricModels.fit(training, settings).with_forecast(holdout)
    return scored.select("video_id", F.inline(F.array(*metric_structs))).filter(
        "actual_log IS NOT NULL"
    )


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Compute model and baseline RMSE, MAE and R squared per metric from the output of ``predict_holdout``."""
    agg_exprs = ["count(*) AS n_videos"]
    for prefix, prediction_col in (
        ("", "predicted_log"),
        ("baseline_", "baseline_log"),
    ):
        mse = f"avg(pow({prediction_col} - actual_log, 2))"
        agg_exprs += [
            f"sqrt({mse}) AS {prefix}rmse",
            f"avg(abs({prediction_col} - actual_log)) AS {prefix}mae",
            f"1 - try_divide({mse}, var_pop(actual_log)) AS {prefix}r_squared",
        ]
    return predictions.groupBy("metric").agg(*map(F.expr, agg_exprs))


def evaluate_holdout(
    video_history: DataFrame, report_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score the holdout set, publish the error summary and return the predictions."""
    predictions = predict_holdout(video_history, settings)
    publish_table(summarize_errors(predictions), report_dir)
    return predictions


@report
def evaluate_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three models on a holdout set of the most recent videos."""
    return evaluate_holdout(
        read_table(spark, data_dir, "video_history"),
        output_path(spark, "holdout-report"),
    )


def monitor_predictions(
    classified_uploads: DataFrame,
    video_stats: DataFrame,
    models: MetricModels,
    report_dir: str,
) -> DataFrame:
    """Return predicted and actual views for uploads measured after a week, and publish errors by week and category."""
    settled = join_settled_readings(classified_uploads, video_stats).withColumns(
        utc_date_fields("published_at")
    )
    predicted = predicted_count("views", "music_category")
    comparison = checkpointed(
        models.with_forecast(settled).select(
            "video_id",
            week_start(utc_date("published_at")).alias("week_start"),
            "music_category",
            F.col("view_count").alias("actual_views"),
            predicted.alias("predicted_views"),
            (F.log1p(predicted) - F.log1p("view_count")).alias("log_error"),
        )
    )
    weekly_errors = comparison.groupBy("week_start", "music_category").agg(
        F.count("*").alias("n_videos"),
        F.avg("log_error").alias("mean_log_error"),
        F.sqrt(F.avg(F.pow("log_error", 2))).alias("rms_log_error"),
    )
    publish_table(weekly_errors, report_dir)
    return comparison


@report
def prediction_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the views predicted at upload with those measured a week or more later."""
    return monitor_predictions(
        read_classified_uploads(spark, data_dir),
        read_table(spark, data_dir, "video_stats"),
        load_saved_models(spark, data_dir),
        output_path(spark, "weekly-errors"),
    )
