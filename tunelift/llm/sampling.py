"""Deterministic fold assignment and size-limited sampling of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.operators.ranking import top_per_key


def fold_by_doc_id(n_folds: int) -> Column:
    """Return the fold index: the CRC-32 of ``doc_id`` cast to a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def balanced_sample(
    df: DataFrame, label_col: str, max_rows: int
) -> tuple[DataFrame, list]:
    """Return up to ``max_rows`` rows with a non-null label, and the sorted labels. Each label has the same quota.

    Rows are sampled by a hash of ``doc_id``. The ``turn`` column is the 1-based row number within each label.
    """
    counts = dict(
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(max_rows + 1)
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot hold every value of {label_col}"
        )
    if not counts:
        return df.limit(0).withColumn("turn", F.lit(1)), []

    # Pre-filter each label to slightly more than its quota, so frequent labels don't inflate the shuffle.
    quota = max_rows // len(counts)
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, n in counts.items()
            for item in (label, (1.2 * quota + 30) / n)
        )
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    return top_per_key(
        df.filter(sample_key < fractions[F.col(label_col)]),
        [label_col],
        [sample_key],
        quota,
        "turn",
    ), sorted(counts)
