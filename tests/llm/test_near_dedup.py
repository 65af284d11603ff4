"""Test HyperMinHash estimates and check near-duplicate groups against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    documents,
    reference_components,
    prose,
    with_conflicting_columns,
    words_of,
)
from tunelift.llm import hyperminhash
from tunelift.llm.near_dedup import (
    drop_near_duplicates,
    plan_block_comparisons,
    near_duplicate_groups,
)
from tunelift.llm.queries import document_near_duplicates
from tunelift.storage.workspace import IntermediateTables


def reference_groups(texts: list, threshold_pct: int, shingle_size: int) -> list[tuple]:
    tokenized = list(map(words_of, texts))
    starts = (
        range(max(len(words) - shingle_size + 1, bool(words))) for words in tokenized
    )
    shingles = [
        {tuple(words[i : i + shingle_size]) for i in offsets}
        for words, offsets in zip(tokenized, starts)
    ]
    pairs = (
        (left, right)
        for left, right in combinations(range(len(shingles)), 2)
        if shingles[left] & shingles[right]
    )
    roots = reference_components(
        len(shingles),
        (
            (a, b)
            for a, b in pairs
            if 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["this", "that"])
    return " ".join(words)


def make_sketch_pairs(
    size: int, n_shared: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size - n_shared), dtype=np.uint64
    )
    sides = hashes[:, :size], hashes[:, -size:]
    return tuple(
        np.array([hyperminhash.sketch(np.sort(row)) for row in side]) for side in sides
    )


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_a_band(size):
    left, right = make_sketch_pairs(size, size * 6 // 7, 400)
    estimate, n_used = hyperminhash.estimate_jaccard(left, right, size, size)
    assert estimate.mean() == pytest.approx(0.75, abs=0.01)
    assert hyperminhash.may_reach_threshold(estimate, n_used, 0.75).all()
    width = hyperminhash.band_width(0.75)
    assert (
        (hyperminhash.band_keys(left, width) == hyperminhash.band_keys(right, width))
        .any(axis=1)
        .all()
    )


def test_correction_matches_collision_rate_of_disjoint_sets():
    left, right = make_sketch_pairs(2000, 0, 400)
    collision_rate = (left[:, None] == right).mean()
    correction = 1 - hyperminhash.estimate_jaccard(left, left, 2000, 2000)[0].mean()
    assert correction == pytest.approx(collision_rate, rel=0.1)


@pytest.mark.parametrize(("percent", "width", "block_rows"), [(75, 5, 8), (50, 3, 256)])
def test_groups_match_all_pairs_reference(spark, percent, width, block_rows):
    rng = random.Random(3)
    base = prose(1, 150)
    boilerplate = prose(2, 80)
    chain = [prose(3, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = (
        EDGE_CASE_TEXTS
        + chain
        + [apply_random_edits(base, rng.randint(1, 8), rng) for _ in range(150)]
    )
    texts += [
        f"{boilerplate} {prose(seed, rng.randint(5, 40))}" for seed in range(100, 180)
    ]
    # Jaccard similarity of exactly 0.75 and just below it. Only ASCII letters are lowercased.
    texts += ["a b c d e f g", "A b c\td e f g h", "k l m n o p", "k l m n o p q"]
    texts += ["é x", "É x", "X", base, base.upper()]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts), "digest", "component", "kept"
    )
    groups = near_duplicate_groups(docs, percent / 100, width, block_rows)
    assert sorted(map(tuple, groups.collect())) == reference_groups(
        texts, percent, width
    )


def test_blocks_of_large_component_are_compared_only_with_other_components(
    spark, as_if_large
):
    # Pairing all blocks of this bucket would take 90 billion comparisons. Only the last block has a second component.
    last_block = 300_000
    member = "struct(id AS doc_id, 0L AS component)"
    non_member = "struct(-1L AS doc_id, -1L AS component)"
    blocks = spark.range(last_block + 1).selectExpr(
        "7L AS bucket",
        "id AS block",
        f"IF(id < {last_block}, 0L, NULL) AS sole",
        f"IF(id < {last_block}, array({member}), array({member}, {non_member})) AS guests",
    )
    comparisons = plan_block_comparisons(blocks).selectExpr(
        f"block = {last_block}", f"partner = {last_block}", "guests.component"
    )
    assert sorted(
        map(tuple, comparisons.groupBy(*comparisons.columns).count().collect())
    ) == [
        (False, True, [0], last_block),
        (True, False, [-1], last_block),
        (True, True, [0, -1], 1),
    ]


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    text = prose(4, 100)
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "kept"
    ).select("kept", "text", "doc_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in records(deduplicated)) == [
        "3",
        "7",
        "8",
        "None",
    ]


def test_bands_and_shingles_are_not_broadcast_even_when_files_are_small(
    spark, monkeypatch, capsys
):
    original_write = IntermediateTables.write
    monkeypatch.setattr(
        IntermediateTables,
        "write",
        lambda tables, df: df.explain() or original_write(tables, df),
    )
    text = prose(4, 100)
    assert drop_near_duplicates(documents(spark, [text, f"{text} more"])).count() == 1
    joins = set(re.findall(r"(\w+)Join \[coalesce\((\w+)#", capsys.readouterr().out))
    assert {key for _, key in joins} >= {"bucket", "shingle", "pivot", "doc_id"}
    assert {strategy for strategy, _ in joins} == {"SortMerge"}


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_table_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        document_near_duplicates(spark, sample_dir),
        run_sql_definition("document_near_duplicates", sample_dir),
    )
