"""Commands for model evaluation, tuning, versioning and batch scoring."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tunelift.commands.addresses import history_at, index_at
from tunelift.jobs.backfill import backfill_scores
from tunelift.jobs.training_table import open_training_table, start_training_table
from tunelift.models.boosting import TreeSettings
from tunelift.models.evaluation import evaluate_holdout
from tunelift.models.metric_models import MetricModels, ModelStore
from tunelift.models.tuning import DEPTHS, SIZES, tune_hyperparameters
from tunelift.sources.tables import read_table, stream_table
from tunelift.storage.versions import read_published_table
from tunelift.streaming.retraining import start_retraining


def adopt(
    spark: SparkSession, views: str, likes: str, comments: str, models: str
) -> None:
    """Import three externally trained Spark ML pipelines as the current models."""
    ModelStore(spark, models).save(
        MetricModels.adopt(
            spark, {"views": views, "likes": likes, "comments": comments}
        )
    )


def evaluate(
    spark: SparkSession, history: str, output: str, trees: int = TreeSettings.n_trees
) -> None:
    """Train models with the most recent videos held out, then publish and show the holdout errors."""
    evaluate_holdout(history_at(spark, history), output, TreeSettings(trees))
    read_published_table(spark, output).show()


def tune(
    spark: SparkSession,
    history: str,
    output: str,
    depths: Sequence[int] = DEPTHS,
    sizes: Sequence[int] = SIZES,
) -> None:
    """Tune the views model, show the holdout errors, and publish the best model with its hyperparameters."""
    tune_hyperparameters(history_at(spark, history), output, depths, sizes).show()


def backfill(spark: SparkSession, history: str, models: str, output: str) -> None:
    """Score all historical videos and overwrite the scenario scores table."""
    backfill_scores(
        history_at(spark, history), ModelStore(spark, models).load(), output
    )


def retrain(
    spark: SparkSession,
    data: str,
    index: str,
    models: str,
    job: str,
    trees: int = TreeSettings.n_trees,
    every: str | None = "1 day",
) -> None:
    """Retrain as new rows arrive in video_stats and promote the models with the lowest error."""
    training_table = open_training_table(spark, f"{job}/training")
    start_training_table(training_table, read_table(spark, data, "video_history"))
    video_stats = stream_table(spark, data, "video_stats")
    store = ModelStore(spark, models)
    start_retraining(
        video_stats,
        index_at(spark, index),
        training_table,
        store,
        job,
        every,
        TreeSettings(trees),
    ).wait()


def rollback(spark: SparkSession, models: str, version: int) -> None:
    """Roll back to an earlier model version; a running scoring stream picks it up in its next micro-batch."""
    ModelStore(spark, models).restore(version)


COMMANDS = (adopt, evaluate, tune, backfill, retrain, rollback)
