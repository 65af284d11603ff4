"""Word splitting and hashing. Words are delimited by ASCII whitespace: spaces, tabs, and line or page breaks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName
from tunelift.llm.batches import value_lengths, lengths_to_offsets

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SLOT_BITS = 23


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words, in order, and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), value_lengths(word_lists)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash of each ASCII-lowercased word."""
    words, counts = split_words(pc.ascii_lower(texts))
    dict_encoded = words.dictionary_encode()
    return _hashes(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()], counts


def _hashes(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class WordCache:
    """Encodes texts word by word, caching the token ids of each word.

    ``encode_words`` returns a list of token ids per word. When the cache exceeds ``capacity`` bytes,
    all entries except those used by the latest call are evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = 64 * 2**20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        # Maps each hash slot to a cache index. A word evicted by a hash collision is simply re-encoded.
        self._slots = np.full(2**_SLOT_BITS, -1, np.int32)

    def encode(self, words: pa.Array, counts: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened words and the word count per text."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(lengths_to_offsets(counts)), ids_by_word.values
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        slots = (_hashes(unique_words) >> 64 - _SLOT_BITS).view(np.int64)
        indices = self._slots.take(slots)
        cached_words = self._words.take(pa.array(indices, mask=indices < 0))
        misses = pc.indices_nonzero(
            pc.not_equal(cached_words, unique_words).fill_null(True)
        ).to_numpy()
        if len(misses):
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(unique_words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, unique_words.take(misses)])
            self._slots[slots[misses]] = indices[misses] = np.arange(
                len(self._words) - len(misses), len(self._words)
            )
        ids = self._ids.take(indices)
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = unique_words, ids
            self._slots.fill(-1)
            self._slots[slots] = np.arange(len(unique_words))
        return ids
