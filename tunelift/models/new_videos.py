"""Pre-publication forecasts: a prediction interval for views, and the probability of going viral."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import (
    null_if_negative,
    log_per_subscriber,
    zero_if_null,
)
from tunelift.functions.text import hashtags
from tunelift.functions.times import utc_time_fields
from tunelift.models.evaluation import split_train_holdout
from tunelift.models.logistic import fit_probability, linear_predictor
from tunelift.records.history import history_videos, split_by_time
from tunelift.records.music import CHART_MUSIC, OTHER_MUSIC
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import materialized


def _encode_cyclical(name: str, value: Column, period: int) -> dict[str, Column]:
    angle = value * (2 * math.pi / period)
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def _linear_features() -> dict[str, Column]:
    """Encode the five model features for a linear model. Hidden subscriber counts are stored as 0."""
    return {
        "log_subscribers": F.log1p("total_subscribers"),
        "hides_subscribers": F.expr("int(total_subscribers = 0)"),
        "years": F.expr("year + month / 12"),
        **_encode_cyclical("month", F.col("month"), 12),
        **_encode_cyclical("weekday", F.col("day_of_week"), 7),
        "has_other_music": F.expr(f"int(music_track = {OTHER_MUSIC})"),
        "has_chart_music": F.expr(f"int(music_track = {CHART_MUSIC})"),
    }


def predict_intervals(
    training: DataFrame, videos: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Return a point estimate of each video's views and a prediction interval with the target ``coverage``.

    The estimate comes from a linear model of log views, and the interval from its residual quantiles.
    Ten coefficients are too few to overfit, so training residuals are used instead of a calibration set.
    """
    if training.isEmpty():
        raise ValueError("there are no videos to learn from")
    features = _linear_features()
    examples = training.withColumns({**features, "label": F.log1p("views")})
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(assembled)
    estimate = linear_predictor(list(features), model.coefficients, model.intercept)
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    lower, upper = examples.agg(
        F.percentile_approx(F.col("label") - estimate, quantiles)
    ).first()[0]
    offsets = {
        "views_low": min(lower, 0.0),
        "predicted_views": 0.0,
        "views_high": max(upper, 0.0),
    }

    def to_views(log_views: Column) -> Column:
        return F.expm1(
            F.least(F.greatest(log_views, F.lit(0.0)), F.lit(math.log(2**63)))
        )

    bounds = (
        to_views(estimate + offset).alias(name) for name, offset in offsets.items()
    )
    return videos.withColumns(features).select(
        "video_id", F.col("views").alias("actual_views"), *bounds
    )


@report
def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction intervals for the views of the most recent videos."""
    return predict_intervals(
        *split_train_holdout(read_table(spark, data_dir, "video_history"))
    )


def predict_virality(video_history: DataFrame) -> DataFrame:
    """Predict the probability that views exceed subscribers for the last 90 days of videos, training on older ones."""
    text_features = {
        "n_hashtags": F.size(hashtags("title", "description")),
        "title_length": F.log1p(zero_if_null(F.length("title"))),
    }
    features = {
        **_linear_features(),
        **_encode_cyclical("hour", utc_time_fields("published_at")["hour"], 24),
        "lifetime_reach": zero_if_null(
            log_per_subscriber(null_if_negative("total_views"))
        ),
        "hides_lifetime_views": null_if_negative("total_views").isNull().cast("int"),
    }
    videos = (
        history_videos(video_history.withColumns(text_features))
        .filter("total_subscribers > 0")
        .withColumns(features)
    )
    feature_cols = [*text_features, *features]
    examples = videos.selectExpr(
        "video_id",
        "published_at",
        "views > total_subscribers AS went_viral",
        *feature_cols,
    )
    training, holdout = split_by_time(materialized(examples))
    probability = fit_probability(training, feature_cols, "went_viral")
    return holdout.select("video_id", "went_viral", probability.alias("probability"))


@report
def viral_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, before publication, the probability that a short's views exceed its channel's subscriber count."""
    return predict_virality(read_table(spark, data_dir, "video_history"))
