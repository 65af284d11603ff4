"""Near-duplicate detection for embeddings using collision counting on sorted random projections.

A window on a random projection holds a fixed fraction of all vectors, so counting over a whole label would be
quadratic. Each label is therefore partitioned several times into cells of a few hundred vectors, and
projections are sorted, counted and verified per cell. Pairs are never materialized as rows: a cell emits
each vector's link count and a single edge that preserves connectivity.

Skew is handled without losing recall. Identical vectors are collapsed into one weighted point. An oversized
cell is split into partitions that are compared pairwise. Vectors within half the threshold angle of a leader
form a cluster (``ball``): they are all linked to each other, so only links leaving the cluster need a search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.llm.batches import to_list_array
from tunelift.llm.projections import CollisionSearch, normalize_rows
from tunelift.operators.components import connected_components
from tunelift.operators.joins import lookup
from tunelift.storage.workspace import IntermediateTables, materialized

_NO_CLUSTER = -1
# A partition id stores its cluster id in the upper bits.
_PART_BITS = 32

Leader = tuple[str, np.ndarray]


def embedding_groups(
    vectors: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    cell_rows: int = 512,
    sample_rows: int = 1000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` vectors have the same
    dimension and a cosine similarity at or above the search threshold. A row has no links if its id or label
    is null, or its vector is null, empty, zero or has a null or non-finite element. Duplicate rows are
    linked to each other. Other columns are not read.

    Cells hold up to about ``cell_rows`` vectors, and partitions twice that. Cluster leaders are chosen
    from a sample of ``sample_rows`` vectors, which affects only performance.
    """
    rows = _with_digest(vectors)
    with IntermediateTables() as intermediates:
        aggs = (
            F.min("vec_id").alias("node"),
            F.first("space").alias("space"),
            F.first("embedding").alias("embedding"),
        )
        points = intermediates.write(
            rows.dropna(subset="digest")
            .groupBy("digest")
            .agg(*aggs, F.count("*").alias("weight"))
        )
        leaders = _find_cluster_leaders(points, search, 2 * cell_rows, sample_rows)
        points = intermediates.write(
            _assign_cells_and_clusters(points, search, leaders, cell_rows)
        )

        assignments = lookup(
            _assign_partition_pairs(points, 2 * cell_rows),
            points.drop("digest", "space", "ball"),
            ["node"],
        )
        partition_pairs = assignments.groupBy(
            "space", "division", "cell", "low", "high"
        )
        pair_links = partition_pairs.applyInArrow(
            lambda group: _compare_partition_pair(group, search),
            "node bigint, root bigint, found bigint",
        )
        links = intermediates.write(
            pair_links.unionByName(_links_within_clusters(points))
        )

        degrees = links.groupBy("node").agg(F.sum("found").alias("found"))
        nodes = lookup(
            points.select("digest", "node", "weight"), degrees, ["node"], "left"
        )
        nodes = lookup(
            nodes, connected_components(links.select("node", "root")), ["node"], "left"
        )
        groups = lookup(rows, nodes, ["digest"], "left").select(
            "vec_id",
            F.expr("coalesce(found, 0) + coalesce(weight - 1, 0)").alias("n_links"),
            F.coalesce("root", "node", "vec_id").alias("component_id"),
        )
        return materialized(
            groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` (dimension and label) and, for valid rows, a 128-bit ``digest``."""
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.concat(
            F.size("embedding").cast("string"),
            F.lit(" "),
            F.col("label").cast("string"),
        ).alias("space"),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("space")
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (F.hex(F.xxhash64(F.lit(seed), "space", "embedding")) for seed in (0, 1))
    return rows.withColumn("digest", F.when(is_valid, F.concat_ws(" ", *hashes)))


def _cluster_cosine_threshold(search: CollisionSearch) -> float:
    """Return the cosine similarity to a leader that guarantees members are linked, with a margin for rounding."""
    return math.cos(math.acos(search.threshold) / 2 * 0.999)


def _find_cluster_leaders(
    points: DataFrame, search: CollisionSearch, min_members: int, sample_rows: int
) -> list[Leader]:
    """Find sampled vectors estimated to have more than ``min_members`` near neighbors in the full dataset."""
    sample = (
        points.orderBy("digest")
        .limit(sample_rows)
        .select("space", "embedding")
        .toArrow()
    )
    count_threshold = max(2, min_members * sample.num_rows / max(points.count(), 1))
    leaders = []
    for space, members in _group_by_space(sample):
        unit_vectors = _normalize_embeddings(members)
        is_neighbor = unit_vectors @ unit_vectors.T >= _cluster_cosine_threshold(search)
        while (neighbor_counts := is_neighbor.sum(axis=1)).max() > count_threshold:
            leaders.append((space, unit_vectors[neighbor_counts.argmax()]))
            is_neighbor &= ~is_neighbor[neighbor_counts.argmax()]
    return leaders


def _assign_cells_and_clusters(
    points: DataFrame, search: CollisionSearch, leaders: list[Leader], cell_rows: int
) -> DataFrame:
    """Add each point's ``cells``, one per division of its space, and its cluster id, ``ball``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, members in (
            group for batch in batches for group in _group_by_space(pa.table(batch))
        ):
            unit_vectors = _normalize_embeddings(members)
            cells = search.cells(unit_vectors, members["n_cuts"][0].as_py())
            cluster_ids = np.full(len(unit_vectors), _NO_CLUSTER)
            for cluster_id, (leader_space, leader) in enumerate(leaders):
                if leader_space == space:
                    cluster_ids[
                        (cluster_ids == _NO_CLUSTER)
                        & (unit_vectors @ leader >= _cluster_cosine_threshold(search))
                    ] = cluster_id
            assigned = members.append_column(
                "cells", to_list_array(cells.ravel(), np.full(*cells.shape))
            )
            yield from assigned.append_column(
                "ball", pa.array(cluster_ids)
            ).drop_columns("n_cuts").to_batches()

    n_cuts = F.greatest(F.ceil(F.log2(F.count("*") / cell_rows)), F.lit(0))
    points_with_cuts = lookup(
        points, points.groupBy("space").agg(n_cuts.alias("n_cuts")), ["space"]
    )
    return points_with_cuts.mapInArrow(
        assign_batches, f"{points.schema.toDDL()}, cells array<bigint>, ball bigint"
    )


def _assign_partition_pairs(points: DataFrame, partition_rows: int) -> DataFrame:
    """Return, for each point and cell, the partition pairs (``low``, ``high``) that include its own ``part``."""
    cell_keys = ["space", "division", "cell"]
    point_cells = points.select(
        "node", "space", "ball", F.posexplode("cells").alias("division", "cell")
    )
    base_id = F.shiftleft("ball", _PART_BITS)
    partition_ids = F.sequence(
        base_id, base_id + F.ceil(F.count("*") / partition_rows) - 1
    )
    by_cluster = point_cells.groupBy(*cell_keys, "ball").agg(
        partition_ids.alias("parts")
    )
    layouts = by_cluster.groupBy(*cell_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("ball", "parts"))).alias("layout")
    )

    def needs_comparison(cluster_id: Column, _: Column) -> Column:
        return (cluster_id != F.col("ball")) | (cluster_id == _NO_CLUSTER)

    partners = F.flatten(F.map_values(F.map_filter("layout", needs_comparison))).alias(
        "partners"
    )
    plans = layouts.select(
        *cell_keys, "layout", F.explode("layout").alias("ball", "parts")
    )
    plans = plans.select(*cell_keys, "ball", F.size("parts").alias("n_parts"), partners)
    partition_id = base_id + F.pmod(F.xxhash64("node"), "n_parts")
    assigned = lookup(point_cells, plans, [*cell_keys, "ball"]).withColumn(
        "part", partition_id
    )
    paired = assigned.select(
        "node", *cell_keys, "part", F.explode("partners").alias("partner")
    )
    pair_columns = {
        "low": F.least("part", "partner"),
        "high": F.greatest("part", "partner"),
    }
    return paired.withColumns(pair_columns).drop("partner")


def _compare_partition_pair(group: pa.Table, search: CollisionSearch) -> pa.Table:
    """Find, verify and aggregate the links between two partitions of a cell, or within one partition."""
    unit_vectors = _normalize_embeddings(group)
    nodes = group["node"].to_numpy()
    weights = group["weight"].to_numpy()
    low, high, division = (
        group[name][0].as_py() for name in ("low", "high", "division")
    )
    left, right = (
        np.flatnonzero(group["part"].to_numpy() == partition_id)
        for partition_id in (low, high)
    )

    is_candidate = (
        search.collisions(unit_vectors[left], unit_vectors[right])
        >= search.least_collisions
    )
    if low == high:
        is_candidate &= nodes[:, None] < nodes
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left, right = left[left_mask], right[right_mask]
    is_linked = is_candidate[np.ix_(left_mask, right_mask)] & (
        unit_vectors[left] @ unit_vectors[right].T >= search.threshold
    )
    # To avoid double counting, keep a pair only in the first division where it shares a cell.
    for earlier_cells in _to_matrix(group["cells"]).T[:division]:
        is_linked &= earlier_cells[left, None] != earlier_cells[right]

    rows, columns = np.nonzero(is_linked)
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    degrees = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    np.add.at(degrees, src, weights[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "root": roots, "found": degrees}).filter(
        degrees > 0
    )


def _links_within_clusters(points: DataFrame) -> DataFrame:
    members = points.filter(F.col("ball") != _NO_CLUSTER).select(
        "node", "ball", "weight"
    )
    clusters = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    return lookup(members, clusters, ["ball"]).select(
        "node", "root", (F.col("total") - F.col("weight")).alias("found")
    )


def _group_by_space(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    indexed = pa.table({"space": table["space"], "row": np.arange(table.num_rows)})
    groups = indexed.group_by("space", use_threads=False).aggregate([("row", "list")])
    return (
        (space.as_py(), table.take(indices.values))
        for space, indices in zip(groups["space"], groups["row_list"])
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _normalize_embeddings(table: pa.Table) -> np.ndarray:
    return normalize_rows(_to_matrix(table["embedding"]))
