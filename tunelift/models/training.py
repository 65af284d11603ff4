"""The training job: fit and publish the views, likes and comments models."""

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.models.boosting import TreeSettings
from tunelift.models.metric_models import MetricModels, ModelStore, predicted_log
from tunelift.records.history import METRICS, validate_history, get_valid_rows
from tunelift.sources.tables import read_table, table_path
from tunelift.storage import folders
from tunelift.storage.versions import publish_table
from tunelift.storage.workspace import open_workspace, output_path

MODEL_DIR_CONFIG_KEY = "spark.tunelift.modelDir"
PREVIEW_ROWS = 20


def train_models(
    video_history: DataFrame,
    store: ModelStore,
    rejects_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> int:
    """Publish invalid rows with their rejection reason, train on the valid rows and save the new current version."""
    validated = validate_history(video_history.withColumn("record", F.struct("*")))
    publish_table(
        validated.where("problem IS NOT NULL").select("record.*", "problem"),
        rejects_dir,
    )
    return store.save(MetricModels.fit(get_valid_rows(video_history), settings))


def predict_history(video_history: DataFrame, models: MetricModels) -> DataFrame:
    """Return unrounded predictions of all three metrics for every valid row."""
    return _predictions(get_valid_rows(video_history), models)


def show_preview(video_history: DataFrame, models: MetricModels) -> None:
    """Print predictions of all three metrics for the first ``PREVIEW_ROWS`` valid rows to stderr."""
    preview_df = get_valid_rows(video_history).orderBy("line_no").limit(PREVIEW_ROWS)
    print(
        _predictions(preview_df, models)
        .toPandas()
        .sort_values("line_no")
        .to_string(index=False),
        file=sys.stderr,
    )


def _predictions(df: DataFrame, models: MetricModels) -> DataFrame:
    predictions = (
        F.expm1(predicted_log(metric)).alias(f"predicted_{metric}")
        for metric in METRICS
    )
    return models.with_forecast(df).select("line_no", "video_id", *predictions)


def get_report_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the model store used by reports, located at ``spark.tunelift.modelDir``.

    Defaults to a workspace directory keyed by the training table's path, size and modification time.
    """
    path = table_path(data_dir, "video_history")
    fingerprint = f"{path} {folders.size_in_bytes(spark, path)} {folders.modified_millis(spark, path)}"
    default_dir = f"{open_workspace(spark)}/models-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    return ModelStore(spark, spark.conf.get(MODEL_DIR_CONFIG_KEY, default_dir))


def trained_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the model store used by reports, running the training job first if it is empty."""
    store = get_report_model_store(spark, data_dir)
    if not store.version():
        train_models(
            read_table(spark, data_dir, "video_history"),
            store,
            output_path(spark, "unusable-rows"),
        )
    return store


def load_saved_models(spark: SparkSession, data_dir: str) -> MetricModels:
    """Load the current models from ``trained_model_store``."""
    return trained_model_store(spark, data_dir).load()


@report
def train_metric_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the views, likes and comments models, then score the training rows with the saved models."""
    video_history = read_table(spark, data_dir, "video_history")
    store = get_report_model_store(spark, data_dir)
    models = store.load(
        train_models(video_history, store, output_path(spark, "unusable-rows"))
    )
    show_preview(video_history, models)
    return predict_history(video_history, models)
