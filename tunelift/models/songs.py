"""Models for charting songs: audio feature clustering and chart survival forecasting."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null, has_multiple_values
from tunelift.models.logistic import fit_probability
from tunelift.operators.joins import lookup
from tunelift.records.charts import first_record_per_song, placings
from tunelift.session import run_concurrently
from tunelift.sources.schemas import AUDIO_FEATURES
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import checkpointed, materialized


def cluster_songs(entries: DataFrame, k: int = 6, n_init: int = 3) -> DataFrame:
    """Run k-means on standardized audio features and return each song's cluster and distance to its centroid.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    is_finite = " AND ".join(f"abs({name}) < double('inf')" for name in AUDIO_FEATURES)
    songs = checkpointed(
        first_record_per_song(entries.filter(is_finite)).select(
            "spotify_id", "name", *AUDIO_FEATURES
        )
    )
    if songs.isEmpty():
        return songs.selectExpr("spotify_id", "name", "0 AS cluster", "0D AS distance")
    stats = songs.agg(
        *(
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in AUDIO_FEATURES
        )
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(AUDIO_FEATURES, stats)
    )
    scaled = songs.select("spotify_id", "name", F.array(*z_scores).alias("sound"))
    scaled = scaled.withColumn("features", array_to_vector("sound"))

    estimators = (
        KMeans(predictionCol="cluster", k=k, maxIter=50, seed=seed)
        for seed in range(n_init)
    )
    models = run_concurrently(
        entries.sparkSession,
        *(partial(estimator.fit, scaled) for estimator in estimators),
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled
    )

    dims = range(len(AUDIO_FEATURES))
    centroids = clustered.groupBy("cluster").agg(
        F.array(*(F.expr(f"avg(sound[{i}])") for i in dims)).alias("centre")
    )
    squared_distance = " + ".join(f"pow(sound[{i}] - centre[{i}], 2)" for i in dims)
    return lookup(clustered, centroids, ["cluster"]).selectExpr(
        "spotify_id", "name", "cluster", f"sqrt({squared_distance}) AS distance"
    )


@report
def cluster_songs_by_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group charted songs into six clusters by audio features so creators can search for music by style."""
    return cluster_songs(read_table(spark, data_dir, "chart_entries"))


def _with_chart_context(rankings: DataFrame, horizon_days: int) -> DataFrame:
    """Add the chart's ``depth``, the song's current and trailing average country counts, and ``is_decided``.

    ``is_decided`` is true if the country has a chart ``horizon_days`` later, so the outcome is known.
    """
    epoch_day = F.unix_date("snapshot_date")
    horizon_window = (
        Window.partitionBy("country")
        .orderBy(epoch_day)
        .rangeBetween(horizon_days, horizon_days)
    )
    charts = (
        rankings.groupBy("country", "snapshot_date")
        .agg(F.max("daily_rank").alias("depth"))
        .withColumn("is_decided", F.count("*").over(horizon_window) > 0)
    )
    trailing_window = (
        Window.partitionBy("spotify_id")
        .orderBy(epoch_day)
        .rangeBetween(-horizon_days, -1)
    )
    song_reach = (
        rankings.groupBy("spotify_id", "snapshot_date")
        .agg(F.count("*").alias("n_countries"))
        .withColumn("countries_before", F.avg("n_countries").over(trailing_window))
    )
    return lookup(
        lookup(rankings, charts, ["country", "snapshot_date"]),
        song_reach,
        ["spotify_id", "snapshot_date"],
    )


def forecast_survival(entries: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Return the survival probability and actual outcome for entries ``horizon_days`` before the latest chart.

    To avoid leakage, features use no future data and the model trains only on entries whose outcome was known
    by the forecast date. Entries whose country has no chart on the outcome date are excluded from training.
    """
    rankings = checkpointed(
        placings(entries).select("spotify_id", "country", "snapshot_date", "daily_rank")
    )
    forecast_date = (
        rankings.agg(F.max("snapshot_date")).first()[0] or date.max
    ) - timedelta(horizon_days)

    window = Window.partitionBy("spotify_id", "country").orderBy("day_no")
    relative_rank = F.col("daily_rank") / F.col("depth")
    features = {
        "standing": relative_rank,
        "log_rank": F.log("daily_rank"),
        "slide": zero_if_null(
            relative_rank
            - F.avg(relative_rank).over(window.rangeBetween(-horizon_days, -1))
        ),
        "recent_days": F.count("*").over(window.rangeBetween(-horizon_days, -1)),
        "log_countries": F.log("n_countries"),
        "spreading": zero_if_null(
            F.log(F.col("n_countries") / F.col("countries_before"))
        ),
    }
    label = F.count("*").over(window.rangeBetween(horizon_days, horizon_days)) > 0
    enriched = _with_chart_context(rankings, horizon_days).withColumn(
        "day_no", F.unix_date("snapshot_date")
    )
    examples = materialized(enriched.withColumns({**features, "stayed": label}))

    train_df = examples.filter(
        F.col("is_decided")
        & (F.col("snapshot_date") <= forecast_date - timedelta(horizon_days))
    )
    probability = fit_probability(train_df, list(features), "stayed")
    test_df = examples.filter(F.col("snapshot_date") == forecast_date)
    return test_df.select(
        "spotify_id",
        "country",
        "daily_rank",
        "stayed",
        probability.alias("probability"),
    )


@report
def chart_survival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each charting song will still be in that country's chart a week later."""
    return forecast_survival(read_table(spark, data_dir, "chart_entries"))
