"""Test that token IDs from the batched Viterbi search match SentencePiece and decode to the original text."""

import random
import struct
from collections.abc import Sequence
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tunelift.llm import viterbi
from tunelift.llm.queries import PIECE_MODEL, document_pieces, tokenizer_file
from tunelift.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def build_model_proto(
    scores: dict[str, float], symbols: Sequence[str] = (), merging: bool = False
) -> bytes:
    """Serialize a synthetic unigram or BPE model as a protobuf with <unk>, the given pieces and default settings."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    special_pieces = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(symbol, 0, 4) for symbol in symbols
    )
    model_type = bytes([18, 2, 24, 2 if merging else 1])
    return (
        special_pieces
        + b"".join(serialize_piece(piece, score, 1) for piece, score in scores.items())
        + model_type
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\n-=*.aeinrst", max_size=60), min_size=1, max_size=20
    )
)
def test_arbitrary_text_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_concatenated_pieces_match_sentencepiece(model, library):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, limit), k=4))
        for limit in (600, 3000, 32_000) * 5000
    ]
    texts += [char * length + "x" for char in " -=a" for length in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_words_match_sentencepiece(model, library):
    rng = random.Random(0)
    subwords = [
        piece
        for piece in library.id_to_piece(list(range(259, 3000)))
        if piece.isalpha()
    ]
    texts = ["".join(rng.choices(subwords, k=count)) for count in (80, 300, 5000)]
    texts += [
        prefix + unit * count
        for prefix in ("", "st")
        for unit in ("x", "= ", "=", " ")
        for count in (240, 1201)
    ]
    texts += [
        "station" * 900,
        "".join(letter * rng.randint(1, 900) for letter in "aeao" * 4),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("seed", range(6))
def test_window_boundaries_are_repaired_with_small_windows(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(viterbi, "_WINDOW", 2 + seed)
    monkeypatch.setattr(
        viterbi, "_RETRIES", ((1, 1, 100), (2, 100, 12), *viterbi._RETRIES[-1:])
    )
    rng = random.Random(seed)
    pieces = [
        prefix + "".join(letters)
        for prefix in ("", "▁")
        for n in range(6)
        for letters in product("ab", repeat=n)
    ]
    scores = {
        piece: -rng.randint(2, 30)
        for piece in pieces
        if len(piece) == 1 or piece and rng.random() < 0.7
    }
    (path := tmp_path / "made-up.model").write_bytes(
        build_model_proto(scores, merging=True)
    )
    texts = [
        "".join(rng.choices("ab ", [20, 4 * seed, 1], k=length))
        for length in range(120)
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceModel(str(path)).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("letters", ["x", "aeinrst"])
def test_very_long_word_takes_far_fewer_steps_than_characters(
    model, library, monkeypatch, letters
):
    step_counts = []
    original_best_paths = viterbi.MergeSegmenter._best_paths

    def best_paths_spy(segmenter, code_points):
        step_counts.append(len(code_points))
        return original_best_paths(segmenter, code_points)

    monkeypatch.setattr(viterbi.MergeSegmenter, "_best_paths", best_paths_spy)
    word = "".join(random.Random(0).choices(letters, k=300_000))
    assert model.encode(pa.array([word])).to_pylist() == library.encode([word])
    assert sum(step_counts) < len(word) / 20


def test_unigram_model_without_byte_fallback(tmp_path):
    rng = random.Random(0)
    pieces = [
        prefix + "".join(letters)
        for prefix in ("", "▁")
        for n in range(5)
        for letters in product("abc", repeat=n)
    ]
    scores = {
        piece: -rng.randint(2, 12)
        for piece in pieces
        if len(piece) == 1 or piece and rng.random() < 0.5
    }
    (path := tmp_path / "made-up.model").write_bytes(build_model_proto(scores))
    model = PieceModel(str(path))
    library = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("aaabbbccc ?é", k=length)) for length in range(200)]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids) == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    "merging, symbols",
    [
        (False, ["<turn>", "<turn>>", "[é]"]),
        (True, ["<turn>", "<turn>>", "[é]", "▁▁", "a▁b", "c"]),
    ],
)
def test_user_defined_symbols_are_not_split(tmp_path, merging, symbols):
    rng = random.Random(0)
    pieces = [
        prefix + "".join(letters)
        for prefix in ("", "▁")
        for n in range(4)
        for letters in product("abc", repeat=n)
    ]
    scores = {
        piece: -rng.uniform(2, 12) for piece in pieces if piece and piece not in symbols
    }
    (path := tmp_path / "made-up.model").write_bytes(
        build_model_proto(scores, symbols, merging)
    )
    model = PieceModel(str(path))
    library = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices([*"aaabbbc  <>", "<turn>", "[é]"], k=length))
        for length in range(200)
    ]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts) and {1, 2, 3} < set(
        ids.flatten().to_pylist()
    )
    assert model.decode(ids) == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_edge_case_texts_round_trip(spark, model, library, as_if_large):
    encoded = encode_pieces(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), "token_ids", "lossless"
        ),
        model,
    )
    rows = collect_by_id(decode_pieces(encoded, model))
    for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
        ids = library.encode(text)
        actual = [
            rows[doc_id][name] for name in ("token_ids", "n_tokens", "lossless", "text")
        ]
        assert actual == [ids, len(ids), True, text]


def test_literal_space_marker_is_reported_as_lossy(spark, model):
    assert not encode_pieces(documents(spark, ["a▁b"]), model).first()["lossless"]


def test_decodes_edge_case_ids(spark, model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi there"), 2],
        [0],
        [None],
        [99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded = collect_by_id(
        decode_pieces(
            create_df(
                spark, "doc_id bigint, token_ids array<int>", enumerate(id_lists)
            ),
            model,
        )
    )
    assert [decoded[doc_id]["text"].strip() for doc_id in range(7)] == [
        "",
        "",
        "hi there",
        "⁇",
        "⁇",
        "⁇",
        "�",
    ]


def test_empty_input(spark, model):
    assert (
        records(decode_pieces(encode_pieces(documents(spark, []), model), model)) == []
    )


def test_sample_table_matches_sentencepiece(spark, sample_dir, library):
    encoded = collect_by_id(document_pieces(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        assert encoded[doc["doc_id"]]["token_ids"] == library.encode(doc["text"])
        assert encoded[doc["doc_id"]]["lossless"]
