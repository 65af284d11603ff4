"""Tests for invalid UTF-8. Spark strings can hold arbitrary bytes, and one malformed document must not fail a job."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, create_df
from tests.llm.corpus import collect_by_id, prose
from tunelift.llm.backoff import backoff_scores
from tunelift.llm.fingerprints import fingerprint
from tunelift.llm.language import fit_language_model, identify_languages
from tunelift.llm.licenses import scan_licenses
from tunelift.llm.near_dedup import near_duplicate_groups
from tunelift.llm.quality import fit_quality_model, score_quality
from tunelift.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from tunelift.llm.sentence_pieces import PieceModel, encode_pieces
from tunelift.llm.text_encoder import TextEncoder
from tunelift.llm.token_files import read_token_files, write_token_files
from tunelift.storage.workspace import materialized, scratch_path

# Deliberately invalid UTF-8: Latin-1 letters, a truncated emoji and an unpaired surrogate.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 au lait",
    b"caf\xe9 au lait",
    b"caf\xe8 au lait",
    prose(1, 50).encode() + b" \xf0\x9f\x99",
    b"\xed\xa0\xbd\nReleased under the MIT License.",
]


def languages(docs):
    return identify_languages(
        docs,
        fit_language_model(
            docs.withColumn("lang", F.expr("IF(doc_id < 3, 'fr', 'xx')"))
        ),
    )


def quality(docs):
    return score_quality(
        docs,
        fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
    )


def licenses(docs):
    return scan_licenses(docs.withColumn("path", F.concat(F.lit("repo/"), "doc_id")))


def pieces(docs):
    return encode_pieces(docs, PieceModel(tokenizer_file(PIECE_MODEL)))


def stored_tokens(docs):
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        path,
        TextEncoder(tokenizer_file(WORD_TOKENIZER), word_by_word=True),
        end_id=2,
    )
    return read_token_files(docs.sparkSession, path)


@pytest.fixture(scope="module")
def docs(spark):
    binary_docs = create_df(
        spark, "doc_id bigint, text binary", enumerate(INVALID_UTF8_TEXTS)
    )
    stored_docs = materialized(
        binary_docs.withColumn("text", F.col("text").cast("string")).coalesce(1)
    )
    assert stored_docs.filter(F.is_valid_utf8("text")).isEmpty()
    return stored_docs


@pytest.mark.parametrize(
    "operator", [languages, quality, licenses, pieces, stored_tokens]
)
def test_character_operators_read_invalid_bytes_as_replacement_characters(
    docs, operator
):
    repaired_docs = docs.withColumn("text", F.make_valid_utf8("text"))
    assert_same_rows(operator(docs).drop("text"), operator(repaired_docs).drop("text"))


def test_byte_operators_distinguish_invalid_byte_sequences(docs):
    results = {
        "log_score": backoff_scores(docs),
        "component_id": near_duplicate_groups(docs),
        "fingerprint": docs.select("doc_id", fingerprint("text").alias("fingerprint")),
    }
    for column, result in results.items():
        rows = collect_by_id(result)
        assert len(rows) == len(INVALID_UTF8_TEXTS)
        assert rows[0][column] == rows[1][column] != rows[2][column]
