"""Test the compression-based quality classifier on held-out labels and edge cases."""

import numpy as np
import pytest

from tests.comparison import create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tunelift.llm.quality import fit_quality_model, score_quality
from tunelift.llm.queries import document_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def spam(seed: int, n_words: int) -> str:
    """Generate synthetic spam text."""
    return prose(seed, n_words, "BUY NOW $$$ !!! FREE WIN")


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark, sample_dir):
    scored = collect_by_id(document_quality(spark, sample_dir))
    held_out = [
        scored[label["doc_id"]] | label
        for label in read_table_rows(sample_dir, "labels")
    ]
    held_out = [row for row in held_out if row["held_out"]]
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            >= min_recall
        )
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) < 0.03
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())


def test_scoring_uses_full_text_and_handles_edge_cases(spark, as_if_large):
    texts = [
        (prose if i % 4 else spam)(i, 20 + i) for i in range(160)
    ] + EDGE_CASE_TEXTS
    labels = [(i, int(i % 4 > 0)) for i in range(163)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "good", "half", "score")
    labels = create_df(spark, LABELS_SCHEMA, labels)
    model = fit_quality_model(docs, labels, sample_rows=100)
    assert model.weights == pytest.approx(
        fit_quality_model(docs.union(docs), labels, sample_rows=100).weights
    )

    mixed_texts = [
        f"{prose(-1, 500)} {spam(-1, 20_000)}",
        f"{spam(-2, 500)} {prose(-2, 20_000)}",
    ]
    scored = collect_by_id(score_quality(documents(spark, mixed_texts), model))
    assert [scored[doc_id]["predicted"] for doc_id in range(2)] == [0, 1]
    scores = [
        row["score"]
        for _, row in sorted(collect_by_id(score_quality(docs, model)).items())
    ][160:]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[9] == scores[10]
        and all(0 <= score <= 1 for score in scores)
    )
    assert records(score_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(0, 1)], 1), ([(0, 0), (1, 0)], -1)]
)
def test_fit_with_empty_or_single_class_labels(spark, labels, side):
    docs = documents(spark, [prose(1, 5), prose(2, 5000)])
    model = fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert [
        np.sign(row["score"] - 0.5)
        for row in records(score_quality(docs.filter("doc_id = 0"), model))
    ] == [side]
