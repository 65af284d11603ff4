"""Model feature derivation and drift detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import utc_date_fields
from tunelift.records.history import FEATURES, METRICS, validate_history, get_valid_rows
from tunelift.records.music import read_classified_uploads
from tunelift.sources.tables import read_table


def derive_features(video_history: DataFrame) -> DataFrame:
    """Derive each row's features and log labels. Invalid rows get nulls, with the reason in ``problem``."""
    derived_columns = {name: F.col(name) for name in FEATURES} | {
        f"log_video_n{name}": F.log1p(name) for name in METRICS
    }
    masked_columns = (
        F.when(F.isnull("problem"), value).alias(name)
        for name, value in derived_columns.items()
    )
    return validate_history(video_history).select(
        "line_no", "video_id", "problem", *masked_columns
    )


@report
def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training file and derive the five model features and three log labels."""
    return derive_features(read_table(spark, data_dir, "video_history"))


def measure_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Compute each feature's training and live distributions and its population stability index, ``psi``.

    Subscriber counts are bucketed by number of digits. Shares use additive smoothing of 0.5 per bucket.
    """
    subscriber_digits = F.length(F.col("total_subscribers").cast("string"))
    buckets = (
        training.selectExpr(*FEATURES, "false AS is_live")
        .union(live.selectExpr(*FEATURES, "true"))
        .withColumn("total_subscribers", subscriber_digits)
        .unpivot("is_live", list(FEATURES), "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(
            F.expr("count_if(NOT is_live) AS n_training"),
            F.expr("count_if(is_live) AS n_live"),
        )
    )
    feature_window = Window.partitionBy("feature")
    smoothed_counts = {
        dataset: F.col(f"n_{dataset}") + 0.5 for dataset in ("training", "live")
    }
    shares = buckets.withColumns(
        {
            f"{dataset}_share": n / F.sum(n).over(feature_window)
            for dataset, n in smoothed_counts.items()
        }
    )
    psi_term = F.expr("(live_share - training_share) * ln(live_share / training_share)")
    return shares.withColumn("psi", F.sum(psi_term).over(feature_window))


@report
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and live uploads for each model feature."""
    features = {
        **utc_date_fields("published_at"),
        "music_track": F.col("music_category"),
    }
    live = read_classified_uploads(spark, data_dir).withColumns(features)
    return measure_drift(
        get_valid_rows(read_table(spark, data_dir, "video_history")), live
    )
