"""An exact edit distance join that uses segment blocking to limit comparisons.

If a target is split into ``max_distance + 1`` segments, any string within ``max_distance`` edits contains
one segment unchanged, at nearly the same offset (Li et al., "Pass-Join", 2011). Strings that share a
segment form a block. Titles share long segments such as " - Remastered", so blocks that are large on
both sides are not joined directly. Instead, the shared segment is removed from their strings, which
preserves the edit distance, and the remainders are blocked again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.operators.grids import explode_literals
from tunelift.operators.joins import find_hot_keys, lookup
from tunelift.storage.workspace import materialized


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_distance: int, max_block_size: int = 32
) -> DataFrame:
    """Return ``probe``, ``target`` and ``distance`` for all pairs within ``max_distance`` edits.

    Each input has one column of distinct strings. A block is joined once either side has at most
    ``max_block_size`` strings, or once the remainders are so short that they are all near matches anyway.
    """
    probes = probes.toDF("probe").selectExpr("probe", "0L AS block", "probe AS rest")
    targets = targets.toDF("target").selectExpr(
        "target", "0L AS block", "target AS rest"
    )
    candidates = None
    while True:
        targets = materialized(_target_blocks(targets, max_distance))
        matched_probes = lookup(
            _probe_blocks(probes, max_distance),
            targets.select("block").distinct(),
            ["block"],
        )
        probes = materialized(matched_probes.distinct())
        splittable = targets.filter(F.length("rest") > max_distance)
        hot_target_keys, hot_probe_keys = (
            find_hot_keys(df, ["block"], max_block_size) for df in (splittable, probes)
        )
        hot_blocks = materialized(hot_target_keys.join(hot_probe_keys, "block"))

        joinable_targets = lookup(targets, hot_blocks, ["block"], "left_anti").select(
            "block", "target"
        )
        pairs = lookup(probes, joinable_targets, ["block"]).select("probe", "target")
        candidates = pairs if candidates is None else candidates.union(pairs)
        if hot_blocks.isEmpty():
            break
        probes, targets = lookup(probes, hot_blocks, ["block"]), lookup(
            targets, hot_blocks, ["block"]
        )

    distances = candidates.withColumn(
        "distance", F.levenshtein("probe", "target", max_distance)
    )
    return distances.filter("distance >= 0").distinct()


def _target_blocks(targets: DataFrame, max_distance: int) -> DataFrame:
    segments = targets.withColumn("piece", explode_literals(range(max_distance + 1)))
    return _block_by_segment(
        segments, "target", F.length("rest"), F.lit(0), max_distance
    )


def _probe_blocks(probes: DataFrame, max_distance: int) -> DataFrame:
    """Generate probe blocking keys for every feasible target length, segment and shift.

    At least one unchanged segment has no more edits before it than there are segments before it, and
    likewise after it, which bounds its shift.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        f"named_struct('longer_by', {length_diff}, 'piece', {segment_idx}, 'shift', {shift})"
        for length_diff in offsets
        for segment_idx in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_distance - segment_idx
    ]
    segments = probes.selectExpr("*", f"inline(array({', '.join(alignments)}))")
    return _block_by_segment(
        segments,
        "probe",
        F.length("rest") - F.col("longer_by"),
        F.col("shift"),
        max_distance,
    )


def _block_by_segment(
    df: DataFrame,
    text_col: str,
    target_length: Column,
    shift: Column,
    max_distance: int,
) -> DataFrame:
    """Derive each row's blocking key from its segment, and remove that segment from ``rest``."""
    start, end = (
        ((F.col("piece") + i) * target_length / (max_distance + 1)).cast("int") + shift
        for i in (0, 1)
    )
    segment_text = F.substr("rest", start + 1, end - start)
    return df.filter(
        (target_length >= 0) & (start >= 0) & (end <= F.length("rest"))
    ).select(
        text_col,
        F.xxhash64("block", target_length, "piece", segment_text).alias("block"),
        F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
    )
