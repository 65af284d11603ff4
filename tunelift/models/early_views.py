"""Forecast a short's views after one week from its first-day view counts."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import MICROS_PER_HOUR, micros_between
from tunelift.models.logistic import linear_predictor
from tunelift.operators.joins import lookup
from tunelift.records.events import uploads
from tunelift.records.history import split_by_time
from tunelift.records.readings import is_settled
from tunelift.sources.tables import read_tables
from tunelift.storage.workspace import materialized

EARLY_HOURS = 24
RECENT_HOURS = 14 * 24


def early_and_settled_views(videos: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Return uploads that have first-day readings, with the ``first`` and ``last`` of those and ``actual_views``.

    ``actual_views`` comes from the earliest reading at least a week after publication, and is null until one exists.
    """
    video_cols = ["video_id", "published_at", "total_subscribers", "has_track"]
    readings = lookup(
        video_stats.filter("view_count >= 0"), videos.select(*video_cols), ["video_id"]
    )
    age = micros_between("published_at", "read_at")

    def reading_struct(sign: int) -> Column:
        """Build a struct whose max is the latest (``sign`` 1) or earliest (-1) reading; ties go to the highest id."""
        return F.struct(
            (sign * age).alias("order"),
            "reading_id",
            (age / MICROS_PER_HOUR).alias("hours"),
            "view_count",
        )

    is_early = (age > 0) & (age <= EARLY_HOURS * MICROS_PER_HOUR)
    summary = readings.groupBy(*video_cols).agg(
        F.max(F.when(is_early, reading_struct(-1))).alias("first"),
        F.max(F.when(is_early, reading_struct(1))).alias("last"),
        F.max(F.when(is_settled(), reading_struct(-1)))["view_count"].alias(
            "actual_views"
        ),
    )
    return summary.filter(F.isnotnull("last")).withColumn(
        "early_views", F.col("last.view_count")
    )


def _growth_features() -> dict[str, Column]:
    """Build the predictors of remaining growth. Age at the last reading matters most, then the growth rate so far."""
    log_age = F.log1p("last.hours")
    log_first_age = F.log1p("first.hours")
    growth_rate = F.try_divide(
        F.log1p("early_views") - F.log1p("first.view_count"), log_age - log_first_age
    )
    return {
        "age": log_age,
        "age_squared": log_age * log_age,
        "has_pace": (log_age > log_first_age).cast("int"),
        "pace": F.least(F.greatest(zero_if_null(growth_rate), F.lit(0.0)), F.lit(3.0)),
        "log_views": F.log1p("early_views"),
        "log_subscribers": F.log1p("total_subscribers"),
        "hides_subscribers": F.expr("int(total_subscribers = 0)"),
        "has_music": F.col("has_track").cast("int"),
    }


def forecast_week_views(training: DataFrame, videos: DataFrame) -> DataFrame:
    """Add ``predicted_views``, using a linear model of log growth from the first day to the end of the first week.

    Predicted growth is clipped between zero and the maximum seen in training. If there are no labelled
    training rows, the prediction falls back to ``early_views``.
    """
    features = _growth_features()
    log_growth = F.log1p("actual_views") - F.log1p("early_views")
    examples = training.withColumns({**features, "label": log_growth}).filter(
        "label IS NOT NULL"
    )
    max_growth = examples.agg(F.max("label")).first()[0]
    estimate = F.lit(0.0)
    if max_growth is not None:
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        model = LinearRegression(solver="normal", regParam=1e-3).fit(assembled)
        estimate = F.least(
            linear_predictor(list(features), model.coefficients, model.intercept),
            F.lit(max_growth),
        )
    predicted = F.greatest(
        F.expm1(F.log1p("early_views") + estimate), F.col("early_views").cast("double")
    )
    return videos.withColumns(features).select(
        *videos.columns, predicted.alias("predicted_views")
    )


@report
def early_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one-week views from first-day readings for each short published in the last two weeks."""
    events, video_stats = read_tables(spark, data_dir, "upload_events", "video_stats")
    training, recent = split_by_time(
        materialized(early_and_settled_views(uploads(events), video_stats)),
        RECENT_HOURS,
    )
    return forecast_week_views(training, recent).select(
        "video_id", "early_views", "actual_views", "predicted_views"
    )
