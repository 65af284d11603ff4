"""Fixed dimension grids for reports that include combinations with no data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_literals(values: Iterable) -> Column:
    """Return a column that explodes each input row into one row per literal value."""
    return F.explode(F.lit(list(values)))


def build_grid(spark: SparkSession, **dimensions: Iterable) -> DataFrame:
    """Return the Cartesian product of the given dimension values."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode_literals(values))
    return grid.drop("id")
