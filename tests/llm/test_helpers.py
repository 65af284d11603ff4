"""Tests for batch slicing, word tokenization, varint encoding and balanced sampling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import create_df, records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of
from tunelift.llm import varints
from tunelift.llm.batches import slice_by_size
from tunelift.llm.sampling import balanced_sample
from tunelift.llm.words import WordCache, split_words, word_count, word_hashes


def test_slices_cover_all_values_in_small_batches():
    texts = pa.array(["aaaa", None, "bb", "c" * 30, "", "dd", "ee"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_size(texts, 5)
    ]
    assert batches == [["aaaa", None, "bb"], ["c" * 30], ["", "dd", "ee"]]
    assert slice_by_size(texts[:0]) == []


def test_spark_and_arrow_tokenization_match(spark):
    expected = [words_of(text) for text in EDGE_CASE_TEXTS]
    hashes, counts = word_hashes(pa.array(EDGE_CASE_TEXTS))
    counts_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .orderBy("doc_id")
        .select(word_count("text").alias("n"))
    )
    assert (
        counts.tolist()
        == [row["n"] for row in records(counts_df)]
        == list(map(len, expected))
    )
    pairs = set(zip(hashes.tolist(), (word for words in expected for word in words)))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@pytest.mark.parametrize(
    ("capacity", "expected"), [(10**6, ["a", "bb", "c"]), (1, ["a", "bb", "c", "a"])]
)
def test_cache_reencodes_words_only_after_eviction(capacity, expected):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_words, capacity)
    for texts in ([""], ["a bb a", None], ["bb c"], ["c a"]):
        ids = cache.encode(*split_words(pa.array(texts, pa.string())))
        assert ids.to_pylist() == [
            list((text or "").replace(" ", "").encode()) for text in texts
        ]
    assert cache_misses == expected


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=8), max_size=5))
def test_varints_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    counts = list(map(len, lists))
    unpacked = varints.unpack(varints.pack(values, counts))
    assert [part.tolist() for part in unpacked] == [values.tolist(), counts]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    labelled_df = create_df(
        spark,
        "doc_id bigint, kind string",
        enumerate(["hot"] * 3000 + ["rare"] * 7 + [None] * 5),
    )
    sample, classes = balanced_sample(labelled_df, "kind", 100)
    assert classes == ["hot", "rare"]
    assert dict(sample.groupBy("kind").count().collect()) == {"hot": 50, "rare": 7}
    assert sorted(sample.collect()) == sorted(
        balanced_sample(labelled_df.repartition(3), "kind", 100)[0].collect()
    )
    with pytest.raises(ValueError, match="every value"):
        balanced_sample(labelled_df, "kind", 1)
