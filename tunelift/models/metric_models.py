"""Training, persistence and scoring for the views, likes and comments models."""

from collections.abc import Mapping
from functools import cached_property, lru_cache, partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.models.boosting import BIN_COLUMNS, AggregatedTrainingData, TreeSettings
from tunelift.operators.grids import build_grid
from tunelift.records.history import FEATURES, METRICS
from tunelift.records.music import SCENARIOS
from tunelift.session import run_concurrently
from tunelift.storage.versions import VersionedFolder
from tunelift.storage.workspace import checkpointed

_CONTEXT_FEATURES = ("total_subscribers", "year", "month", "day_of_week")


class MetricModels:
    """One Spark ML model per metric."""

    def __init__(self, spark: SparkSession, pipelines: Mapping[str, PipelineModel]):
        self.spark = spark
        self.pipelines = dict(pipelines)

    @classmethod
    def fit(
        cls, df: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "MetricModels":
        """Fit each metric's model on the rows where that metric is not null."""
        train_data = AggregatedTrainingData(df)
        fitted = run_concurrently(
            df.sparkSession,
            *(partial(train_data.fit, metric, settings) for metric in METRICS),
        )
        return cls(df.sparkSession, dict(zip(METRICS, fitted)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MetricModels":
        """Load models written by ``save``."""
        loaded = run_concurrently(
            spark,
            *(partial(PipelineModel.load, f"{path}/{metric}") for metric in METRICS),
        )
        return cls(spark, dict(zip(METRICS, loaded)))

    @classmethod
    def adopt(cls, spark: SparkSession, paths: Mapping[str, str]) -> "MetricModels":
        """Load and validate an externally trained Spark ML pipeline for each metric.

        Each pipeline must assemble the five features, in order, for a GBT model that predicts ln(count + 1).
        """
        pipelines = {metric: PipelineModel.load(paths[metric]) for metric in METRICS}
        for metric, pipeline in pipelines.items():
            stage_types = [type(stage) for stage in pipeline.stages]
            if stage_types != [VectorAssembler, GBTRegressionModel] or pipeline.stages[
                0
            ].getInputCols() != list(FEATURES):
                raise ValueError(
                    f"{paths[metric]} is not a pipeline of boosted trees over {', '.join(FEATURES)}"
                )
        return cls(spark, pipelines)

    def save(self, path: str) -> None:
        """Write each model to ``<path>/<metric>`` in Spark ML's native format."""
        run_concurrently(
            self.spark,
            *(
                partial(model.save, f"{path}/{metric}")
                for metric, model in self.pipelines.items()
            ),
        )

    def with_forecast(
        self, df: DataFrame, name: str = "forecast", **overrides: int
    ) -> DataFrame:
        """Add a struct of predictions per metric and music scenario; see ``predicted_log`` and ``predicted_count``.

        total_subscribers, year, month and day_of_week must each be a column of ``df`` or a constant in
        ``overrides``. Models from ``fit`` have at most 32 * 32 * 12 * 7 bin combinations, so their predictions
        are precomputed and broadcast joined. Externally trained models are scored row by row.
        """
        if not isinstance(self._first_stage, Bucketizer):
            return self._with_walked_trees(df, name, overrides)
        forecasts = F.broadcast(self._forecasts.toDF("_situation", name))
        keyed = df.withColumn("_situation", self._situation(overrides))
        return keyed.join(forecasts, "_situation", "left").drop("_situation")

    def _with_walked_trees(
        self, df: DataFrame, name: str, overrides: Mapping[str, int]
    ) -> DataFrame:
        values = {
            feature: overrides.get(feature, feature) for feature in _CONTEXT_FEATURES
        }
        is_complete = " AND ".join(f"{value} IS NOT NULL" for value in values.values())
        features = (
            f"coalesce({value}, 0) AS {feature}" for feature, value in values.items()
        )
        scored = df.selectExpr(
            "struct(*) AS original", f"{is_complete} AS is_complete", *features
        )
        for (metric, model), music in product(self.pipelines.items(), SCENARIOS):
            prediction = F.col(model.stages[-1].getPredictionCol()).alias(
                f"{metric}_{music}"
            )
            scored = model.transform(
                scored.withColumn("music_track", F.lit(music))
            ).select(*scored.columns, prediction)
        return scored.select(
            "original.*",
            F.when(F.col("is_complete"), self._forecast("{metric}_{music}")).alias(
                name
            ),
        )

    @property
    def _first_stage(self) -> Bucketizer | VectorAssembler:
        return next(iter(self.pipelines.values())).stages[0]

    @cached_property
    def _inner_edges(self) -> dict[str, list[float]]:
        """The finite bin edges for subscribers and year. Predictions are constant between edges."""
        return {
            name: list(edges)[1:-1]
            for name, edges in zip(BIN_COLUMNS, self._first_stage.getSplitsArray())
        }

    def _situation(self, overrides: Mapping[str, int]) -> Column:
        """Encode the bins of the four non-music features as an integer join key, two decimal digits per feature."""
        edges = self._inner_edges
        key_expr = "0"
        for name in _CONTEXT_FEATURES:
            value = overrides.get(name, name)
            if name in edges:
                when_clauses = " ".join(
                    f"WHEN {value} < {edge!r}D THEN {i}"
                    for i, edge in enumerate(edges[name])
                )
                value = f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {len(edges[name])} END"
            key_expr = f"({key_expr}) * 100 + {value}"
        return F.expr(key_expr)

    @cached_property
    def _forecasts(self) -> DataFrame:
        bin_values = {name: [-1.0, *edges] for name, edges in self._inner_edges.items()}
        grid = build_grid(
            self.spark,
            **bin_values,
            month=range(1, 13),
            day_of_week=range(1, 8),
            music_track=SCENARIOS,
        )
        for metric, model in self.pipelines.items():
            grid = model.transform(grid).select(
                *grid.columns, F.col("prediction").alias(metric)
            )
        forecast = self._forecast("max({metric}) FILTER (WHERE music_track = {music})")
        return checkpointed(grid.groupBy(self._situation({})).agg(forecast))

    def _forecast(self, template: str) -> Column:
        """Build the forecast struct from a SQL template for the prediction of one ``{metric}`` and ``{music}``."""
        fields = []
        for metric in self.pipelines:
            log_array = f"array({', '.join(template.format(metric=metric, music=music) for music in SCENARIOS)})"
            fields += [
                f"{log_array} AS log_{metric}",
                f"transform({log_array}, output -> bigint(round(least(greatest(expm1(output), 0), 9e18)))) AS {metric}",
            ]
        return F.expr(f"struct({', '.join(fields)})")


def predicted_log(
    metric: str, music: int | str = "music_track", forecast_col: str = "forecast"
) -> Column:
    """Return the predicted ln(count + 1). ``music`` is a music category or the name of a column holding one."""
    return F.expr(f"{forecast_col}.log_{metric}[{music}]")


def predicted_count(
    metric: str, music: int | str = "music_track", forecast_col: str = "forecast"
) -> Column:
    """Return the predicted count: exp(prediction) - 1, rounded to the nearest integer and clipped at 0."""
    return F.expr(f"{forecast_col}.{metric}[{music}]")


class ModelStore(VersionedFolder):
    """Versioned storage for the three models. Scoring uses the current version; ``restore`` rolls back."""

    def save(self, models: MetricModels) -> int:
        """Publish the models as the current version and return its number."""
        return self.publish(models.save)

    def load(self, version: int | None = None) -> MetricModels:
        """Load a version, by default the current one. Versions are immutable, so loads are cached."""
        return _load_cached(self.spark, self.location(version))


_load_cached = lru_cache(maxsize=8)(MetricModels.load)
