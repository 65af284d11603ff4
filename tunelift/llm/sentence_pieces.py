"""SentencePiece encoding and decoding, using the batched search in ``viterbi``.

The SentencePiece library loads the model and normalizes the text. Ids match the library's output for unigram
and BPE models. A user-defined symbol is always a single piece; no other piece may span two words.
"""

from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tunelift.llm.batches import (
    to_list_array,
    value_lengths,
    lengths_to_offsets,
    run_starts,
    with_arrow_columns,
)
from tunelift.llm.user_symbols import UserSymbols
from tunelift.llm.viterbi import NO_PIECE, UNKNOWN, MergeSegmenter, UnigramSegmenter
from tunelift.llm.words import WordCache

SPACE_MARK = "▁"


class PieceModel:
    """A SentencePiece model loaded from a ``.model`` file. Only the machine that loads it needs the file."""

    def __init__(self, path: str):
        self._processor = processor = SentencePieceProcessor(model_file=path)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        self._symbols = UserSymbols(processor)
        vocab = {
            piece: piece_id
            for piece, piece_id in vocab.items()
            if not self._symbols.spans(piece.encode())
        }
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab):
            raise ValueError(f"{path} has pieces that span several words")

        scores = np.array(processor.get_score(list(range(len(pieces)))))
        self._segmenter = (
            UnigramSegmenter if _is_unigram(processor) else MergeSegmenter
        )(vocab, scores)
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self._byte_ids = (
            np.array(byte_ids, np.int32) if processor.is_byte(byte_ids[0]) else None
        )
        self._surfaces = pa.array(
            [_piece_to_bytes(processor, piece_id) for piece_id in range(len(pieces))],
            pa.binary(),
        )
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of ids, treating null as empty."""
        normalized = [
            self._processor.normalize(text or "").encode() for text in texts.to_pylist()
        ]
        ids = self._cache.encode(*_words(normalized, self._symbols))
        if self._byte_ids is not None:
            return ids
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        flat_ids = ids.flatten().to_numpy()
        row_indices = pc.list_parent_indices(ids).to_numpy()
        keep_mask = (flat_ids != self._processor.unk_id()) | run_starts(
            flat_ids, row_indices
        )
        return to_list_array(
            flat_ids[keep_mask], np.bincount(row_indices[keep_mask], minlength=len(ids))
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, treating a null list as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(valid_ids), value_lengths(ids)), b""
        )
        return [
            data.decode(errors="replace").removeprefix(self._added_prefix)
            for data in joined.to_pylist()
        ]

    def encoded_columns(self, texts: pa.Array) -> tuple:
        """Return each text's ids, its token count, and whether it round-trips losslessly."""
        ids = self.encode(texts)
        return (
            ids,
            value_lengths(ids),
            [
                decoded == (text or "")
                for decoded, text in zip(self.decode(ids), texts.to_pylist())
            ],
        )

    def decoded_columns(self, ids: pa.ListArray) -> tuple:
        """Return the decoded texts as a single-column tuple."""
        return (self.decode(ids),)

    @cached_property
    def _cache(self) -> WordCache:
        # Bind to a copy to avoid a reference cycle, so the cache is freed as soon as a worker drops the model.
        return WordCache(copy(self)._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = "".join(words.to_numpy(zero_copy_only=False))
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ids_by_end = self._segmenter.segment(code_points, lengths)
        is_symbol, symbol_ids = self._symbols.among(words)
        ids_by_end[np.repeat(is_symbol, lengths)] = NO_PIECE
        ids_by_end[np.cumsum(lengths)[is_symbol] - 1] = symbol_ids

        n_ids = (ids_by_end != NO_PIECE).astype(np.intp)
        is_unknown = ids_by_end == UNKNOWN
        fallback_ids = self._processor.unk_id()
        if self._byte_ids is not None:
            n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
            n_ids[is_unknown] = n_bytes[is_unknown]
            fallback_ids = self._byte_ids[
                np.frombuffer(text.encode(), np.uint8)[np.repeat(is_unknown, n_bytes)]
            ]
        ids = np.repeat(ids_by_end, n_ids)
        ids[ids == UNKNOWN] = fallback_ids
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_ids)[lengths_to_offsets(lengths)], ids
        )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the text. It is false if normalization changes the text, or if a
    character is out of vocabulary and the model has no byte fallback. Null and empty texts have no ids. Row order
    is preserved, and duplicate rows get identical results. Invalid UTF-8 is read as U+FFFD, including for ``lossless``.
    """
    text = F.make_valid_utf8("text")
    return with_arrow_columns(
        docs,
        model.encoded_columns,
        "token_ids array<int>, n_tokens bigint, lossless boolean",
        text,
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids``, adding or replacing the ``text`` column.

    A null or empty list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    decode as the unknown piece, and invalid byte sequences become U+FFFD.
    """
    return with_arrow_columns(df, model.decoded_columns, "text string", "token_ids")


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types don't support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE_MARK, " ").encode()


def _words(
    normalized: list[bytes], symbols: UserSymbols
) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading space marks, and the word count per text. A user symbol is one word."""
    content = b"".join(normalized)
    text_starts = lengths_to_offsets(list(map(len, normalized)))
    data, (first, second, third) = np.frombuffer(content, np.uint8), SPACE_MARK.encode()
    is_mark = np.zeros(len(data) + 1, bool)
    is_mark[:-3] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start = is_mark.copy()
    is_start[3:] &= ~is_mark[:-3]
    is_start[text_starts] = True
    for text, offset in zip(normalized, text_starts.tolist()):
        for start, end in symbols.spans(text):
            is_start[offset + start : offset + end] = False
            is_start[offset + start] = is_start[offset + end] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )
    return words, np.diff(starts.searchsorted(text_starts))
