"""Varint encoding for lists of non-negative integers: seven data bits per byte, plus a high continuation bit."""

import numpy as np
import pyarrow as pa

from tunelift.llm.batches import value_lengths, lengths_to_offsets


def pack(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Encode ``values`` as byte strings, where string ``i`` holds the next ``counts[i]`` values."""
    max_width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_width), np.uint8)
    is_present = np.ones((len(values), max_width + 1), bool)
    widths = np.ones(len(values), np.uint8)
    for byte_index in range(max_width):
        low_bits = values.astype(np.uint8) & 127
        values = values >> 7
        is_present[:, byte_index + 1] = has_more = values > 0
        encoded[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
        widths += has_more
    offsets = lengths_to_offsets(widths)[lengths_to_offsets(counts)].astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(encoded[is_present[:, :max_width]]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings into a flat array of values, in order, and the value count per string."""
    encoded = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    last_indices = np.flatnonzero(encoded < 128)
    widths = np.diff(last_indices, prepend=-1)
    values = encoded[last_indices].astype(np.int64)
    for offset in range(1, widths.max(initial=0)):
        incomplete = np.flatnonzero(widths > offset)
        values[incomplete] = (
            values[incomplete] << 7 | encoded[last_indices[incomplete] - offset] & 127
        )
    return values, np.diff(
        last_indices.searchsorted(lengths_to_offsets(value_lengths(packed)))
    )
