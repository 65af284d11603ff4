"""Curriculum mixing of data sources with weights that vary over training.

A source's schedule is a list of weights at evenly spaced knots from the start of training to its
end, linearly interpolated. Its integral is the cumulative demand: the number of words the source must
supply by each point. A document's position is the point at which that demand reaches its offset in the
source's shuffled, repeated stream, so sorting by position satisfies all schedules at once.

All steps are DataFrame operations on one narrow row per document; text is shuffled only in the last step.
This scales to any number and size of sources: running totals are range-partitioned, and only a
few aggregates are collected to the driver.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.llm.words import word_count
from tunelift.operators.ordered import (
    sum_before,
    with_row_index,
    with_running_aggregates,
)
from tunelift.storage.workspace import IntermediateTables, materialized


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, summed over rows with the same id and source."""
    return materialized(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count("text")).alias("size"))
    )


def cycling_schedules(sizes: DataFrame, cycle_length: int = 3) -> DataFrame:
    """Build schedules that start equal and average 1, 2, ... ``cycle_length``, 1, 2, ... by source name, nulls last."""
    sources = sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    mean_weight = F.col("index") % cycle_length + 1
    indexed = with_row_index(sources, [], ["unnamed", "source"], "index")
    start_weight = F.lit(indexed.agg(F.avg(mean_weight)).first()[0]).cast("double")
    return indexed.select(
        "source", F.array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def source_targets(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
) -> DataFrame:
    """Allocate ``budget`` words (default: the corpus size) to sources in proportion to their schedules' integrals.

    ``schedules`` has one row per ``source`` with its ``weights``: at least two, and the same number for each source.
    Null is treated as a regular source, and a source without a schedule gets a target of 0. Targets are capped at
    ``max_epochs`` times the source size; the excess is redistributed to the other sources by weight.

    Returns ``source``, ``source_size``, ``target`` and ``shares``, the weights normalized by the total at each knot.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    with IntermediateTables() as intermediates:
        source_weights = schedules.select(
            "source", F.col("weights").cast("array<double>")
        )
        sources = intermediates.write(
            _join_on_source(totals, source_weights)
        ).withColumn("cap", F.col("source_size") * max_epochs)
        sources = _with_shares(sources).withColumn(
            "weight", F.element_at(_cumulative_demand(F.col("shares")), -1)
        )
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        target = F.least(
            F.col("cap").cast("double"),
            F.col("weight") * _solve_allocation_rate(sources, budget),
        )
        return materialized(
            sources.select("source", "source_size", target.alias("target"), "shares")
        )


def place_documents(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per document occurrence: ``doc_id``, ``source``, zero-based ``epoch`` and ``position`` in [0, 1].

    Documents are never split, and those without words are skipped. After its full epochs, a source adds the
    longest prefix of its shuffled order that fits the target, then the document that best fills the remainder.
    """
    hashed = sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    candidates = with_running_aggregates(
        hashed, ["source"], ["draw", "doc_id"], before=sum_before("size")
    )
    active_targets = targets.filter("target > 0").withColumn(
        "epochs", F.floor(F.col("target") / F.col("source_size"))
    )
    remaining_words = (
        F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
    )
    candidates = materialized(
        _join_on_source(candidates, active_targets, "inner").withColumn(
            "room", remaining_words
        )
    )

    n_copies = F.col("epochs") + (F.col("size") <= F.col("room")).cast("int")
    exploded = candidates.filter(n_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size") / 2
    )
    position = _inverse_cumulative_demand(
        F.col("shares"), F.least(midpoint / F.col("target"), F.lit(1.0))
    )
    selected = exploded.unionByName(
        _select_filler_documents(candidates).withColumn("epoch", F.col("epochs"))
    )
    return materialized(
        selected.select("doc_id", "source", "epoch", position.alias("position"))
    )


def sort_in_training_order(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per placement, globally sorted. Overwrites ``epoch`` and ``position``."""
    rows = docs.drop("epoch", "position").alias("rows")
    placed = placements.alias("placed")
    join_condition = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"placed.{key}"))
        for key in ("doc_id", "source")
    ]
    return (
        rows.join(placed, join_condition)
        .select("rows.*", "epoch", "position")
        .orderBy("position", "doc_id", "epoch")
    )


def with_training_index(df: DataFrame, max_broadcast_files: int = 2**21) -> DataFrame:
    """Add or replace ``training_index``, the zero-based row index of a sorted table read back from storage.

    Spark reads the largest files first, so the order must be recovered from part-file numbers and the row index
    within each file. Input that is not backed by a Parquet table is first materialized in its current order.
    File offsets are broadcast for up to ``max_broadcast_files`` files; beyond that, the join shuffles the rows.
    """
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        df = materialized(df)
    metadata = df.metadataColumn("_metadata")
    rows = df.select(F.struct("*"), metadata["file_path"], metadata["row_index"]).toDF(
        "row", "path", "place"
    )

    part_number = F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    files = materialized(rows.groupBy("path").count()).withColumns(
        {"part": part_number, "length": F.length("path")}
    )
    running_counts = with_running_aggregates(
        files, [], ["part", "length", "path"], start=sum_before("count")
    )
    offsets = running_counts.select(F.xxhash64("path").alias("file"), "start")
    if files.count() <= max_broadcast_files:
        offsets = F.broadcast(offsets)
    indexed_row = F.col("row").withField(
        "training_index", F.col("start") + F.col("place")
    )
    return (
        rows.join(offsets, F.xxhash64("path") == F.col("file"))
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``source`` with null-safe equality. Adaptive query execution splits a skewed source across tasks."""
    right = per_source.withColumnRenamed("source", "_source")
    return df.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop(
        "_source"
    )


def _with_shares(sources: DataFrame) -> DataFrame:
    by_knot = sources.select(F.posexplode("weights").alias("moment", "weight")).groupBy(
        "moment"
    )
    is_valid = F.coalesce(F.col("weight").between(0, 1e100), F.lit(False))
    knot_stats = sorted(
        by_knot.agg(F.sum("weight"), F.count("*"), F.bool_and(is_valid)).collect()
    )
    if len(knot_stats) == 1 or any(
        n != knot_stats[0][2] or not all_valid for _, _, n, all_valid in knot_stats
    ):
        raise ValueError(
            "every schedule needs the same number of weights, at least two, all finite and not negative"
        )
    totals = F.lit([total or 1.0 for _, total, _, _ in knot_stats] or [1.0, 1.0])
    shares = F.transform(
        totals, lambda total, i: F.coalesce(F.get("weights", i), F.lit(0.0)) / total
    )
    return sources.withColumn("shares", shares)


def _cumulative_demand(shares: Column) -> Column:
    """Integrate a schedule up to each knot using the trapezoidal rule with unit spacing."""
    areas = F.transform(
        F.slice(shares, 2, F.size(shares)), lambda share, i: (shares[i] + share) / 2
    )
    initial = F.array(F.lit(0.0)).cast("array<double>")
    return F.aggregate(
        areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _inverse_cumulative_demand(shares: Column, fraction: Column) -> Column:
    """Return the position in [0, 1] at which a schedule's cumulative demand reaches ``fraction`` of its total."""
    demand = _cumulative_demand(shares)
    n_segments = F.size(shares) - 1
    target = fraction * F.element_at(demand, -1)
    segment = F.size(
        F.filter(F.slice(demand, 2, n_segments - 1), lambda value: value < target)
    )
    area = target - demand[segment]
    intercept = shares[segment]
    slope = shares[segment + 1] - shares[segment]
    # Solve intercept * x + slope * x^2 / 2 = area, in a form that also holds when the slope is zero.
    offset = F.try_divide(
        2 * area,
        intercept
        + F.sqrt(F.greatest(intercept * intercept + 2 * slope * area, F.lit(0.0))),
    )
    return (segment + F.least(F.coalesce(offset, F.lit(0.0)), F.lit(1.0))) / n_segments


def _solve_allocation_rate(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight at which the targets sum to the budget, or all reach their caps.

    Sources saturate in order of cap / weight. Each split point in that order gives a lower bound on the
    rate, and one of them is exact, so taking the maximum solves it without iterating.
    """
    weighted = sources.filter("weight > 0").select(
        "source", "cap", "weight", F.expr("-cap / weight").alias("urgency")
    )
    excess_capacity = (weighted.agg(F.sum("cap")).first()[0] or 0) - budget
    prefix_sums = with_running_aggregates(
        weighted,
        [],
        ["urgency", "source"],
        caps=sum_before("cap"),
        weights=sum_before("weight"),
    )
    rate = (F.col("caps") + F.col("cap") - excess_capacity) / (
        F.col("weights") + F.col("weight")
    )
    return prefix_sums.agg(F.max(rate)).first()[0] or 0.0


def _select_filler_documents(candidates: DataFrame) -> DataFrame:
    """Select, per source, the document that best fills the remaining gap, if any gets closer to the target."""
    overflow = candidates.filter("size > room")
    gaps = overflow.filter("room > 0").select(
        "source", F.col("room").alias("gap"), F.col("before").alias("gap_start")
    )
    eligible = (
        _join_on_source(overflow, gaps, "inner")
        .filter("size < 2 * gap")
        .withColumn("before", F.col("gap_start"))
    )
    sort_key = F.struct(F.abs(F.col("size") - F.col("gap")), "draw", "doc_id")
    return (
        eligible.groupBy("source")
        .agg(F.min_by(F.struct(*candidates.columns), sort_key).alias("best"))
        .select("best.*")
    )
