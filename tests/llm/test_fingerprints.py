"""Tests for content-defined chunking against a byte-by-byte reference, and for containment scores."""

import pytest

from tests.comparison import create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tunelift.llm.fingerprints import (
    GEAR,
    content_defined_chunks,
    containment,
    fingerprint,
)


def reference_chunks(data: bytes, normal_size: int) -> list[bytes]:
    chunks = []
    start = 0
    rolling_hash = 0
    gear = GEAR.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        size = end - start
        threshold = (
            2**15 // normal_size if size <= normal_size else 2**17 // normal_size
        )
        if (
            (size >= normal_size // 4 and rolling_hash < threshold)
            or size == 4 * normal_size
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def compute_containment(spark, pairs: list[tuple]) -> list[float]:
    df = create_df(
        spark,
        "doc_id bigint, part string, whole string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    scores = collect_by_id(
        df.select(
            "doc_id",
            containment(fingerprint("part"), fingerprint("whole")).alias("share"),
        )
    )
    return [scores[doc_id]["share"] for doc_id in range(len(pairs))]


@pytest.mark.parametrize("normal_size", [8, 64, 1024])
def test_chunk_boundaries_match_rolling_hash_reference(normal_size):
    for data in ((text or "").encode() for text in EDGE_CASE_TEXTS):
        assert content_defined_chunks(data, normal_size) == reference_chunks(
            data, normal_size
        )


def test_containment_is_shift_resistant_and_asymmetric(spark):
    text, other = prose(1, 4000), prose(2, 4000)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, f"{other} {text}"),
        (f"{other} {text}", text),
        (text, other),
    ]
    assert compute_containment(spark, pairs) == pytest.approx(
        [1, 1, 1, 0.5, 0], abs=0.02
    )


def test_containment_weights_distinct_chunks_by_length(spark):
    part, whole = prose(1, 300) * 3, prose(1, 120)
    part_chunks, whole_chunks = (
        set(reference_chunks(text.encode(), 64)) for text in (part, whole)
    )
    assert compute_containment(spark, [(part, whole)]) == [
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
    ]


def test_containment_handles_null_and_empty_texts(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]
    empty_fingerprints = create_df(spark, "one string, other string", [(None, "")])
    assert empty_fingerprints.select(containment("one", "other")).first()[0] == 1


def test_fingerprints_are_equal_iff_texts_are_equal(spark, as_if_large):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]), "fingerprint"
    )
    rows = records(docs.withColumn("fingerprint", fingerprint("text")))
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert records(documents(spark, []).select(fingerprint("text"))) == []
