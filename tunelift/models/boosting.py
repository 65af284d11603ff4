"""Fit gradient-boosted trees to ln(count + 1) in two passes over the data.

Boosting scans its input once per level of every tree, 500 times for one model. However, trees only
split on binned features (at most 32 bins each), and under squared loss rows that share the same bins
are equivalent to one row with their mean label, weighted by their count. So the first pass computes
the bins, the second aggregates the rows into one cell per bin combination, and the trees are fitted
to those cells. There are at most 32 * 32 * 12 * 7 * 3 cells, regardless of the number of videos.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.operators.ordered import sum_before, sum_overall, with_running_aggregates
from tunelift.records.history import FEATURES, METRICS
from tunelift.storage.workspace import checkpointed

MAX_BINS = 32
BIN_COLUMNS = {"total_subscribers": "subscriber_bin", "year": "year_bin"}
CELL_KEYS = [BIN_COLUMNS.get(name, name) for name in FEATURES]

_CELLS_PER_TASK = 25_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees."""

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1


class AggregatedTrainingData:
    """Training data (five features plus metric counts), pre-aggregated once for reuse across model fits."""

    def __init__(self, df: DataFrame, metrics: Sequence[str] = METRICS):
        self.binner = _fit_bins(df)
        self.assembler = VectorAssembler(inputCols=CELL_KEYS, outputCol="features")
        # Decimal sums are independent of row order, which keeps training deterministic.
        label_sums = (
            F.sum(F.log1p(name).cast("decimal(18, 12)")).alias(f"sum_{name}")
            for name in metrics
        )
        weights = (F.count(name).alias(f"n_{name}") for name in metrics)
        cells = checkpointed(
            self.binner.transform(df).groupBy(*CELL_KEYS).agg(*label_sums, *weights)
        )
        n_cells, *n_rows = cells.agg(
            F.count("*"), *(F.sum(f"n_{name}") for name in metrics)
        ).first()
        self.n_rows = dict(zip(metrics, n_rows))
        partitioned = cells.repartition(
            1 + n_cells // _CELLS_PER_TASK, *CELL_KEYS
        ).sortWithinPartitions(*CELL_KEYS)
        # Clear the Bucketizer metadata so that the trees treat the bins as ordinal rather than categorical.
        self._cells = checkpointed(
            self.assembler.transform(partitioned).withMetadata("features", {})
        )

    def fit(
        self, metric: str, settings: TreeSettings = TreeSettings()
    ) -> PipelineModel:
        """Fit a pipeline that reads the five feature columns and adds ``prediction``, the metric on a log scale."""
        if not self.n_rows[metric]:
            raise ValueError(f"no training row has known {metric}")
        weighted_cells = self._cells.filter(f"n_{metric} > 0").selectExpr(
            "features",
            f"double(sum_{metric}) / n_{metric} AS label",
            f"n_{metric} AS weight",
        )
        regressor = GBTRegressor(
            weightCol="weight",
            lossType="squared",
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=MAX_BINS,
            seed=0,
        )
        return PipelineModel(
            [self.binner, self.assembler, regressor.fit(weighted_cells)]
        )


def _fit_bins(df: DataFrame) -> Bucketizer:
    """Fit quantile bins, or one bin per value for low-cardinality features. Only each bin's minimum is collected."""
    histogram = (
        df.unpivot([], list(BIN_COLUMNS), "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    count_aggs = {"n_below": sum_before("count"), "n_all": sum_overall("count")}
    rank_aggs = {"place": sum_before(F.lit(1)), "n_values": sum_overall(F.lit(1))}
    ranked = with_running_aggregates(
        histogram, ["feature"], ["value"], **count_aggs, **rank_aggs
    )
    bin_index = F.expr(
        f"IF(n_values <= {MAX_BINS}, place, n_below * {MAX_BINS} DIV n_all)"
    )
    bin_mins = ranked.groupBy("feature", bin_index).min("value").collect()
    if not bin_mins:
        raise ValueError("there are no usable training rows")
    lower_bounds = (
        sorted({float(value) for feature, _, value in bin_mins if feature == name})
        for name in BIN_COLUMNS
    )
    splits = [[-math.inf, *(values[1:] or values), math.inf] for values in lower_bounds]
    return Bucketizer(
        inputCols=list(BIN_COLUMNS),
        outputCols=list(BIN_COLUMNS.values()),
        splitsArray=splits,
    )
