"""Column expressions. All run in the JVM and return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row. Use with ``withColumn``.

    Predicate pushdown inlines an expression into every filter on its result. Spark cannot push such
    filters through a generator, so ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(column))
