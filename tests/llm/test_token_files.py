"""Test lossless round trips through the range coder and the token files."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tunelift.llm.queries import WORD_TOKENIZER, token_file_digests, tokenizer_file
from tunelift.llm.range_coder import MAX_VOCAB_SIZE, decode_block, encode_block
from tunelift.llm.text_encoder import TextEncoder
from tunelift.llm.token_files import read_token_files, write_token_files


def reference_token_ids(tokenizer_name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(database=None, deadline=None, max_examples=25)
@given(
    st.lists(st.integers(0, MAX_VOCAB_SIZE - 1) | st.integers(0, 3), max_size=40),
    st.integers(1, 60),
)
def test_blocks_round_trip(pattern, repeats):
    assert (
        decode_block(encode_block(np.array(pattern * repeats, np.int32))).tolist()
        == pattern * repeats
    )


def test_order_zero_coding_approaches_entropy():
    probs = 1 / np.arange(1, 2001) / np.sum(1 / np.arange(1, 2001))
    ids = np.random.default_rng(0).choice(2000, 300_000, p=probs) * 20
    assert bits_per_id(ids) < 1.05 * -(probs @ np.log2(probs))
    assert bits_per_id(np.full(100_000, 7)) < 0.1
    assert (
        bits_per_id(np.random.default_rng(0).integers(MAX_VOCAB_SIZE, size=400_000))
        < 24
    )


@pytest.mark.parametrize("order", [1, 2])
def test_context_models_compress_better_than_order_zero(order):
    rng = np.random.default_rng(order)
    successors = np.array([rng.permutation(32) for _ in range(32)])
    ids = rng.integers(32, size=200_000)
    # All 32 IDs are equally frequent, but 90% of tokens are determined by the previous one or two.
    for i in np.flatnonzero(rng.random(len(ids)) < 0.9):
        ids[i] = successors[ids[i - 2] * (order - 1), ids[i - 1]]
    assert bits_per_id(ids) < 1.5


def test_rejects_corrupted_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(1000))
    # Deliberately corrupted blocks: empty, truncated and with one bit flipped.
    for corrupted in (
        b"",
        block[:-1],
        block[:500] + bytes([block[500] ^ 1]) + block[501:],
    ):
        with pytest.raises(ValueError, match="checksum"):
            decode_block(corrupted)
    with pytest.raises(ValueError, match="between"):
        encode_block(np.array([1, -1]))


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, as_if_large, name, word_by_word
):
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "b tie"),
        (-5, "b tie"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(2**40 + i, prose(i, 60)) for i in range(30)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows[::-1]),
        "part",
        "ids",
        "start",
    )
    write_token_files(
        docs,
        f"{tmp_path}/ids",
        TextEncoder(tokenizer_file(name), word_by_word),
        2,
        block_ids=300,
    )

    expected = reference_token_ids(name, [text for _, text in rows])
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        records(read_token_files(spark, f"{tmp_path}/ids")),
        key=lambda row: row["start"],
    )
    assert [tuple(row.values()) for row in actual] == list(
        zip([doc_id for doc_id, _ in rows], offsets, expected)
    )


def test_read_fails_on_corrupted_block(spark, tmp_path):
    write_token_files(
        documents(spark, ["a text"]),
        f"{tmp_path}/ids",
        TextEncoder(tokenizer_file(WORD_TOKENIZER)),
        2,
    )
    # Deliberately truncate the payload.
    truncated = spark.read.parquet(f"{tmp_path}/ids").withColumn(
        "payload", F.substring("payload", 1, 20)
    )
    truncated.write.parquet(f"{tmp_path}/cut")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/cut").collect()


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        f"{tmp_path}/ids",
        TextEncoder(tokenizer_file(WORD_TOKENIZER)),
        2,
    )
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()


def test_word_by_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x180)),
        *"aeiouSTéÉß .,!'" * 30,
        "'s",
        "'LL",
        "\u0301",
        "\u2003",
        "Σ",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    encoded = TextEncoder(tokenizer_file(WORD_TOKENIZER), word_by_word=True).encode(
        pa.array(texts)
    )
    assert [[*ids, 2] for ids in encoded.to_pylist()] == reference_token_ids(
        WORD_TOKENIZER, texts
    )


def test_word_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_file("byte_bpe_50k.json"), word_by_word=True)


def test_sample_table_digests_match_reference(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = reference_token_ids(WORD_TOKENIZER, [doc["text"] for doc in docs])
    checksums = (
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)) for token_ids in ids
    )
    expected = zip(
        (doc["doc_id"] for doc in docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert sorted(map(tuple, token_file_digests(spark, sample_dir).collect())) == list(
        expected
    )
