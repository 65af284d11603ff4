"""Hyperparameter tuning for the views model, validated on a holdout set of the most recent videos."""

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.models.boosting import AggregatedTrainingData, TreeSettings
from tunelift.models.evaluation import split_train_holdout
from tunelift.session import run_concurrently
from tunelift.sources.tables import read_table
from tunelift.storage import folders
from tunelift.storage.versions import VersionedFolder
from tunelift.storage.workspace import output_path

DEPTHS, SIZES = (3, 5, 7), (25, 50, 100)

_COMPARISON_SCHEMA = """
    max_depth int, n_trees int, n_training bigint, n_validation bigint,
    baseline_rmse double, rmse double, is_best boolean
"""


def tune_hyperparameters(
    video_history: DataFrame,
    model_dir: str,
    depths: Sequence[int] = DEPTHS,
    sizes: Sequence[int] = SIZES,
) -> DataFrame:
    """Return the views model's holdout RMSE for each depth and number of trees, and publish the best model.

    The first n trees of a boosted ensemble form the n-tree model, so the grid search needs only one fit per depth.
    """
    spark = video_history.sparkSession
    train_df, holdout_df = split_train_holdout(video_history)
    train_data = AggregatedTrainingData(train_df, ["views"])
    labelled = holdout_df.withColumn("label", F.log1p("views")).withColumn(
        "weight", F.lit(1.0)
    )
    holdout_features = PipelineModel(
        [train_data.binner, train_data.assembler]
    ).transform(labelled)
    mean = train_df.agg(F.avg(F.log1p("views"))).first()[0]
    n_validation, baseline_rmse = labelled.agg(
        F.count("*"), F.sqrt(F.avg(F.pow(F.col("label") - mean, 2)))
    ).first()

    grid = [TreeSettings(max(sizes), depth) for depth in depths]
    models = dict(
        zip(
            grid,
            run_concurrently(
                spark, *(partial(train_data.fit, "views", params) for params in grid)
            ),
        )
    )
    rmses = {}
    for params, model in models.items():
        mse_by_iteration = model.stages[-1].evaluateEachIteration(
            holdout_features, "squared"
        )
        rmses |= {
            TreeSettings(size, params.max_depth): math.sqrt(mse_by_iteration[size - 1])
            for size in sizes
        }
    best = min(
        rmses, key=lambda params: (rmses[params], params.n_trees, params.max_depth)
    )

    def save_best_model(path: str) -> None:
        (models.get(best) or train_data.fit("views", best)).save(f"{path}/views")
        folders.create_json_file(spark, f"{path}/settings.json", asdict(best))

    VersionedFolder(spark, model_dir).publish(save_best_model)
    common_values = (train_data.n_rows["views"], n_validation, baseline_rmse)
    rows = [
        (params.max_depth, params.n_trees, *common_values, rmse, params == best)
        for params, rmse in rmses.items()
    ]
    return spark.createDataFrame(rows, _COMPARISON_SCHEMA)


@report
def tune_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over tree depth and number of trees for the views model, and select the best combination."""
    return tune_hyperparameters(
        read_table(spark, data_dir, "video_history"), output_path(spark, "tuned-model")
    )
