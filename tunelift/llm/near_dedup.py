"""Group near-duplicate documents using LSH banding of HyperMinHash sketches.

Documents that share a band key fall into the same bucket. To avoid enumerating all pairs in a bucket:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the most similar pivot (minimum-id document) of its buckets. This
   connects a near-duplicate group of any size with one comparison per member.
3. Drop buckets whose members now form a single component. From the rest, prune documents that share
   too few shingles with all other components combined. This eliminates buckets caused only by
   boilerplate.
4. Split the remaining documents into blocks of bounded size. Compare two blocks only if they contain
   different components in the same bucket, and emit only the edges needed to connect the matches.

Steps 2 and 3 are only optimizations: the result is the same as comparing every pair in every bucket.
Bands, sketches and shingles are far larger in memory than on disk, so they are never broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.llm import hyperminhash
from tunelift.llm.batches import to_list_array, split_batches
from tunelift.operators.components import connected_components
from tunelift.operators.joins import shuffled_lookup
from tunelift.operators.ordered import sum_before, with_running_aggregates
from tunelift.operators.ranking import first_per_key
from tunelift.storage.workspace import IntermediateTables, materialized

# When sizing blocks, each document takes one slot plus one more per this many shingles.
_SHINGLES_PER_SLOT = 2048


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_rows: int = 256,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Documents are connected if the Jaccard similarity of their full shingle sets is at least ``threshold``.
    The false negative rate is about 1 in 100,000 at the threshold and far lower for more similar pairs.
    Matching ignores ASCII case. A text with fewer than ``shingle_words`` words has one shingle; a null or
    blank text has none and forms a singleton group. Rows that share an id must be duplicates and get
    identical results. A row with a null id is never grouped, has a null component, and is kept. Other
    columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    with IntermediateTables() as staging:
        sketches = staging.write(_compute_sketches(texts, shingle_words))
        unique_docs = staging.write(
            first_per_key(sketches.dropna(subset="digest"), ["digest"], ["doc_id"])
        )
        members = staging.write(_bucket_members(unique_docs, threshold))
        shingle_sets = staging.write(
            _shingle_sets(texts, members.select("doc_id").distinct(), shingle_words)
        )

        pivot_components = connected_components(
            _links_to_pivots(members, unique_docs, shingle_sets, threshold)
        )
        unresolved = staging.write(
            _filter_unresolved_buckets(
                staging.write(_with_component(members, pivot_components, "doc_id"))
            )
        )
        candidates = staging.write(
            shuffled_lookup(
                unresolved,
                _prune_candidates(unresolved, shingle_sets, threshold),
                ["doc_id"],
            )
        )
        block_edges = _links_between_blocks(
            staging.write(_filter_unresolved_buckets(candidates)),
            shingle_sets,
            threshold,
            block_rows,
            staging,
        )

        canonical_ids = unique_docs.select("digest", F.col("doc_id").alias("first"))
        rows = shuffled_lookup(sketches, canonical_ids, ["digest"], "left").withColumn(
            "first", F.coalesce("first", "doc_id")
        )
        rows = _with_component(
            _with_component(rows, pivot_components, "first"),
            connected_components(block_edges),
            "component",
        )
        is_representative = F.col("doc_id").eqNullSafe(F.col("component"))
        groups = rows.withColumns(
            {"component_id": F.col("component"), "kept": is_representative}
        )
        return materialized(
            groups.select("doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the minimum-id row of each near-duplicate group and all rows with a null id, preserving all columns."""
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    representative_ids = groups.filter("kept").select("doc_id").hint("merge")
    deduplicated = docs.join(representative_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.filter(F.isnull("doc_id")).unionByName(deduplicated)


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, set digest (null for an empty set or null id) and sketch registers."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hyperminhash.shingle_sets(batch["text"], shingle_words)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "registers": [
                    hyperminhash.sketch(shingles).tobytes() for shingles in shingle_sets
                ],
            }
            yield pa.record_batch(columns)

    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, registers binary",
    )
    return sketches.withColumn(
        "digest", F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )


def _bucket_members(unique_docs: DataFrame, threshold: float) -> DataFrame:
    """Return the members of each LSH bucket with multiple documents, with the bucket's minimum id as ``pivot``."""

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sketches: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(
            hyperminhash.as_registers(sketches), hyperminhash.band_width(threshold)
        )
        return to_list_array(keys.ravel(), np.full(*keys.shape))

    # Skip sets so small that even one extra shingle would put the similarity below the threshold.
    eligible = unique_docs.filter(
        F.col("n_shingles") / (F.col("n_shingles") + 1) >= threshold
    )
    banded = eligible.select(
        "doc_id",
        "n_shingles",
        F.explode_outer(compute_band_keys("registers")).alias("bucket"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n_members")
    )
    return shuffled_lookup(
        banded, buckets.filter("n_members > 1").drop("n_members"), ["bucket"]
    )


def _shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets for ``doc_ids`` only, since the sets take more storage than their texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hyperminhash.shingle_sets(batch["text"], shingle_words)
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    selected_texts = texts.join(doc_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return selected_texts.mapInArrow(
        shingle_batches, "doc_id bigint, shingles array<bigint>"
    )


def _links_to_pivots(
    members: DataFrame,
    unique_docs: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Link each document to its best pivot by estimated Jaccard similarity, if the exact value meets the threshold."""

    @F.arrow_udf("double")
    def estimate_similarity(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        registers = hyperminhash.as_registers(left), hyperminhash.as_registers(right)
        estimate, n_used = hyperminhash.estimate_jaccard(
            *registers, left_size.to_numpy(), right_size.to_numpy()
        )
        return pa.array(
            np.where(
                hyperminhash.may_reach_threshold(estimate, n_used, threshold),
                estimate,
                0.0,
            )
        )

    def join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
        pivot_attributes = attributes.toDF(
            "pivot", *(f"pivot_{name}" for name in attributes.columns[1:])
        )
        return shuffled_lookup(
            shuffled_lookup(pairs, attributes, ["doc_id"]), pivot_attributes, ["pivot"]
        )

    pairs = members.filter("doc_id != pivot").select("doc_id", "pivot").distinct()
    pair_sketches = join_pair_attributes(
        pairs, unique_docs.select("doc_id", "registers", "n_shingles")
    )
    estimate = estimate_similarity(
        "registers", "pivot_registers", "n_shingles", "pivot_n_shingles"
    )
    scored_pairs = pair_sketches.select("doc_id", "pivot", estimate.alias("estimate"))
    best_pairs = first_per_key(
        scored_pairs, ["doc_id"], [F.desc("estimate"), "pivot"]
    ).filter("estimate > 0")
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles"))
    similarity = intersection_size / (
        F.size("shingles") + F.size("pivot_shingles") - intersection_size
    )
    return (
        join_pair_attributes(best_pairs, shingle_sets)
        .filter(similarity >= threshold)
        .select("doc_id", "pivot")
    )


def _with_component(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    joined = shuffled_lookup(
        df, roots.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("component", F.coalesce("root", node_col)).drop("root")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple components, adding the bucket's minimum set size as ``least_size``."""
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    buckets = members.groupBy("bucket").agg(
        spans_components, F.min("n_shingles").alias("least_size")
    )
    return shuffled_lookup(
        members.drop("least_size"), buckets.filter("mixed").drop("mixed"), ["bucket"]
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ids of documents whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that all shingles a document shares with other components occur in a single document.
    """
    documents = members.groupBy("doc_id", "component", "n_shingles").agg(
        F.min("least_size").alias("least_size")
    )
    with_sets = shuffled_lookup(documents, shingle_sets, ["doc_id"])
    doc_shingles = with_sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    shared_shingles = shuffled_lookup(
        doc_shingles, shingle_flags.filter("mixed"), ["shingle"]
    )
    overlaps = shuffled_lookup(
        documents,
        shared_shingles.groupBy("doc_id").agg(F.count("*").alias("shared")),
        ["doc_id"],
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("least_size") - F.col("shared"), F.lit(0)
    )
    return overlaps.filter(F.col("shared") / min_union_size >= threshold).select(
        "doc_id"
    )


def _links_between_blocks(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    block_rows: int,
    staging: IntermediateTables,
) -> DataFrame:
    """Find edges between components by comparing block pairs, shuffling each document only to pairs that need it."""
    # Sorting co-locates similar documents and gives a large component its own blocks, which need no mutual comparison.
    documents = members.groupBy("doc_id", "component", "n_shingles").agg(
        F.min("pivot").alias("home")
    )
    offset = sum_before(F.col("n_shingles") + _SHINGLES_PER_SLOT)
    with_offsets = with_running_aggregates(
        documents, [], ["home", "component", "doc_id"], before=offset
    )
    blocks = with_offsets.select(
        "doc_id",
        F.floor(F.col("before") / (block_rows * _SHINGLES_PER_SLOT)).alias("block"),
    )

    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("sole")
    block_docs = F.collect_list(F.struct("doc_id", "component")).alias("guests")
    bucket_blocks = staging.write(
        shuffled_lookup(members, blocks, ["doc_id"])
        .groupBy("bucket", "block")
        .agg(sole_component, block_docs)
    )
    distinct_docs = F.array_distinct(F.flatten(F.collect_list("guests")))
    comparisons = (
        plan_block_comparisons(bucket_blocks)
        .groupBy("block", "partner")
        .agg(distinct_docs.alias("guests"))
    )
    pair_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    pair_docs = shuffled_lookup(
        comparisons.select(*pair_key, "block", F.inline("guests")),
        shingle_sets,
        ["doc_id"],
    )
    return pair_docs.groupBy("low", "high").applyInArrow(
        lambda rows: _compare_block_pair(rows, threshold), "one bigint, other bigint"
    )


def plan_block_comparisons(bucket_blocks: DataFrame) -> DataFrame:
    """List the documents in each ``block`` to compare with each ``partner`` block that has a different component.

    ``bucket_blocks`` has one row per ``bucket`` and ``block``, with its documents in ``guests`` and, if they
    all belong to one component, that component in ``sole``. Rows containing only a bucket's largest component
    are never joined to each other, so an outlier in a bucket with a huge near-duplicate group adds two rows
    per block, avoiding a quadratic join.
    """
    block_counts = bucket_blocks.dropna(subset="sole").groupBy("bucket", "sole").count()
    largest = first_per_key(block_counts, ["bucket"], [F.desc("count"), "sole"])
    flagged = shuffled_lookup(
        bucket_blocks, largest, ["bucket", "sole"], "left"
    ).withColumn("outside", F.isnull("count"))
    partners = flagged.selectExpr(
        "bucket", "outside", "block AS partner", "sole AS partner_sole"
    )
    probes = flagged.withColumn(
        "outside", F.expr("explode(IF(outside, array(true, false), array(true)))")
    )
    docs_to_compare = F.expr(
        "filter(guests, guest -> NOT guest.component <=> partner_sole)"
    ).alias("guests")
    block_pairs = shuffled_lookup(probes, partners, ["bucket", "outside"]).filter(
        "(sole = partner_sole) IS NOT TRUE"
    )
    return block_pairs.select("block", "partner", docs_to_compare)


def _compare_block_pair(pair_docs: pa.Table, threshold: float) -> pa.Table:
    """Find edges between components within one block pair.

    Candidate pairs come from band collisions, are filtered by estimated Jaccard similarity, and are then
    verified exactly. Pairs already connected by earlier edges skip verification.
    """
    shingle_sets = [
        shingles.values.to_numpy().view(np.uint64) for shingles in pair_docs["shingles"]
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    registers = np.array(list(map(hyperminhash.sketch, shingle_sets)))
    blocks = pair_docs["block"].to_numpy()
    components = pair_docs["component"].to_numpy().copy()

    shares_band = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for keys in hyperminhash.band_keys(registers, hyperminhash.band_width(threshold)).T:
        shares_band |= keys[:, None] == keys
    if pair_docs["low"][0] != pair_docs["high"][0]:
        shares_band &= blocks[:, None] != blocks
    left_idx, right_idx = np.nonzero(shares_band & (components[:, None] < components))
    estimate, n_used = hyperminhash.estimate_jaccard(
        registers[left_idx], registers[right_idx], sizes[left_idx], sizes[right_idx]
    )
    is_candidate = hyperminhash.may_reach_threshold(estimate, n_used, threshold)

    edges = []
    for i, j in zip(left_idx[is_candidate].tolist(), right_idx[is_candidate].tolist()):
        if (
            components[i] != components[j]
            and hyperminhash.jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            edges.append((components[i], components[j]))
            components[components == components[j]] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
