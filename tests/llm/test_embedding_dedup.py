"""Tests for collision-counting embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows, create_df, records
from tests.llm.corpus import run_sql_definition, with_conflicting_columns
from tunelift.llm.embedding_dedup import embedding_groups
from tunelift.llm.projections import CollisionSearch, normalize_rows
from tunelift.llm.queries import embedding_near_duplicates
from tunelift.llm.tables import CORPUS_TABLES


def rotate_vectors(
    unit_vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that it has the given cosine similarity to the original."""
    directions = rng.standard_normal(unit_vectors.shape)
    directions = normalize_rows(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * directions


def test_collision_count_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((1500, 64)))
    neighbors = rotate_vectors(unit_vectors, 0.93, rng)
    search = CollisionSearch(recall=0.95)
    is_candidate = search.collisions(unit_vectors, neighbors) >= search.least_collisions
    shares_cell = (search.cells(unit_vectors, 12) == search.cells(neighbors, 12)).any(
        axis=1
    )
    assert 0.95 <= (is_candidate.diagonal() & shares_cell).mean() < 1
    assert np.count_nonzero(is_candidate) == np.count_nonzero(is_candidate.diagonal())


@pytest.mark.parametrize("cell_rows", [16, 512])
def test_groups_match_all_pairs_comparison(spark, tmp_path, cell_rows):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((200, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    # A third of the rows cluster around one vector, some within its ball's radius and some outside.
    cluster = rotate_vectors(
        base_vectors[[1] * 200], rng.uniform(0.94, 1, 200) ** 0.5, rng
    )
    near_threshold = rotate_vectors(base_vectors[:80], rng.uniform(0.92, 0.94, 80), rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            cluster[:5],
            near_threshold,
            7 * base_vectors[[2] * 30],
        ]
    )
    labels = np.where(rng.random(len(vectors)) < 0.9, 1, 2)
    rows = zip(
        rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist()
    )
    embeddings = create_df(spark, CORPUS_TABLES["embeddings"], rows)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        embedding_groups(embeddings, cell_rows=cell_rows),
        run_sql_definition("embedding_near_duplicates", str(tmp_path)),
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (None, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1.1e-300], 1),
        (31, [1e-300, 1.1e-300], 1),
    ]
    embeddings = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>, label int", rows),
        "digest",
        "kept",
    )
    expected = (
        [(vec_id, 0, vec_id, True) for vec_id, *_ in rows[:-3]]
        + [(30, 2, 30, True)]
        + [(31, 2, 30, False)] * 2
    )
    actual = [tuple(row.values()) for row in records(embedding_groups(embeddings))]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert embedding_groups(create_df(spark, CORPUS_TABLES["embeddings"], [])).isEmpty()


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    assert_same_rows(
        embedding_near_duplicates(spark, sample_dir),
        run_sql_definition("embedding_near_duplicates", sample_dir),
    )
