"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_sql_definition,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.test_plans import get_query_plan
from tunelift.llm.backoff import backoff_scores
from tunelift.llm.queries import document_perplexity


def reference_log_scores(
    texts: list, order: int, discount: float, training_ids: range
) -> list[float]:
    def count_ngrams(words: list) -> Counter:
        ends = range(1, len(words) + 1)
        return Counter(
            tuple(words[end - n : end])
            for end in ends
            for n in range(min(order, end) + 1)
        )

    def score(ngram: tuple, doc_counts: Counter) -> float:
        if not ngram:
            return 1 / (corpus_counts[()] - doc_counts[()] + 1)
        count = corpus_counts[ngram] - doc_counts[ngram]
        return (
            count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            if count
            else discount * score(ngram[1:], doc_counts)
        )

    words_per_doc = list(map(words_of, texts))
    corpus_counts = Counter()
    counts_per_doc = [
        count_ngrams(words) if doc_id in training_ids else Counter()
        for doc_id, words in enumerate(words_per_doc)
    ]
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    return [
        sum(
            math.log(score(tuple(words[max(0, end - order) : end]), doc_counts))
            for end in range(1, len(words) + 1)
        )
        for words, doc_counts in zip(words_per_doc, counts_per_doc)
    ]


def test_matches_hand_computed_scores(spark):
    scored = collect_by_id(
        backoff_scores(documents(spark, ["A b c new b", "a b c", "a b d", None]))
    )
    word_scores = [2 / 6, 2 / 2, 1 / 2, 0.4**3 / 7, 0.4**2 * 2 / 6]
    assert scored[0]["log_score"] == pytest.approx(math.log(math.prod(word_scores)))
    assert scored[0]["perplexity"] == pytest.approx(math.prod(word_scores) ** (-1 / 5))
    assert scored[3] == {
        "doc_id": 3,
        "n_words": 0,
        "log_score": 0.0,
        "perplexity": None,
    }


@pytest.mark.parametrize(
    ("order", "discount", "every"), [(3, 0.4, 1), (1, 0.4, 1), (5, 0.7, 2)]
)
def test_edge_case_texts_match_reference_across_blocks_and_shards(
    spark, as_if_large, order, discount, every
):
    texts = EDGE_CASE_TEXTS + [
        f"a shared header {prose(seed, seed * 3, 'ka lo')}" for seed in range(60)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "block", "counted", "log_score"
    )
    scored = collect_by_id(
        backoff_scores(
            docs, order, discount, F.col("doc_id") % every == 0, block_bytes=10_000
        )
    )
    expected = reference_log_scores(texts, order, discount, range(0, len(texts), every))
    assert [
        scored[doc_id]["log_score"] for doc_id in range(len(texts))
    ] == pytest.approx(expected)


def test_duplicate_rows_count_as_separate_documents(spark):
    scored = records(
        backoff_scores(
            create_df(spark, "doc_id bigint, text string", [(None, "a b")] * 2)
        )
    )
    assert [row["log_score"] for row in scored] == pytest.approx([math.log(1 / 2)] * 2)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_corpus_without_words(spark, texts):
    assert [
        row["n_words"] for row in records(backoff_scores(documents(spark, texts)))
    ] == [0] * len(texts)


def test_texts_counts_and_totals_are_each_shuffled_once(spark, as_if_large):
    scores = backoff_scores(documents(spark, ["a b", "a c"]))
    scores.collect()
    final_plan = get_query_plan(scores).split("== Initial Plan ==")[0]
    assert (final_plan.count(" Exchange ("), final_plan.count("ReusedExchange (")) == (
        3,
        1,
    )


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    assert_same_rows(
        document_perplexity(spark, sample_dir),
        run_sql_definition("document_perplexity", sample_dir),
    )
