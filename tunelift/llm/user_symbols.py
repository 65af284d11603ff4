"""User-defined SentencePiece symbols, such as chat markers, which always encode as a single piece."""

import re
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# From the model protobuf: the field numbers of the pieces and of a piece's type, and the user-defined enum value.
_PIECES, _KIND, _USER_DEFINED = 1, 3, 4
# Protobuf wire types: varint, and the fixed-width types mapped to their sizes in bytes.
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}


class UserSymbols:
    """Finds user symbols in normalized text. The library doesn't expose them, so they are parsed from the protobuf."""

    def __init__(self, processor: SentencePieceProcessor):
        pieces = (
            value
            for field, value in _fields(processor.serialized_model_proto())
            if field == _PIECES
        )
        ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if (_KIND, _USER_DEFINED) in _fields(piece)
        ]
        names = list(map(processor.id_to_piece, ids))
        self._ids = pa.array(ids, pa.int32())
        self._names = pa.array(names, pa.string())
        longest_first = sorted(map(str.encode, names), key=len, reverse=True)
        self._pattern = (
            re.compile(b"|".join(map(re.escape, longest_first))) if names else None
        )

    def spans(self, text: bytes) -> list[tuple[int, int]]:
        """Return each symbol's start and end byte offsets. Overlaps resolve to the leftmost-longest match."""
        return (
            [match.span() for match in self._pattern.finditer(text)]
            if self._pattern
            else []
        )

    def among(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words that are symbols, and the ids of those symbols."""
        indices = pc.index_in(words, self._names)
        return (
            indices.is_valid().to_numpy(zero_copy_only=False),
            self._ids.take(indices.drop_null()).to_numpy(),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field, _read_varint(stream)
        else:
            yield field, stream.read(
                _FIXED_BYTES.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    has_more, low_bits = divmod(stream.read(1)[0], 128)
    return low_bits + 128 * _read_varint(stream) if has_more else low_bits
