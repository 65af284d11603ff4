"""An adaptive context-mixing range coder for a block of token ids.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0), the
likely successor of the previous id (order 1), and that of the previous two (order 2). The mixing weights
are also learned, separately for each combination of the order-1 and order-2 confidence levels.

Arithmetic coding is serial, so a block is split into lanes of consecutive ids, and numpy advances the
coders of all lanes by one id at a time. The lanes share one model, which is updated every few steps
and reset for each block.

Block layout (little-endian): a CRC-32 of the remaining bytes, the number of ids and the bitmap length
(32 bits each); a deflated bitmap of the ids that occur; the number of words in each lane
(16 bits each); and the lanes' 32-bit words.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_VOCAB_SIZE = 2**21

_HEADER = struct.Struct("<II")
_IDS_PER_LANE = 512
_MAX_STRIDE = 32
_WEIGHT_BITS = 8
_PAIR_SLOT_BITS = 16
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
# Each coder keeps its interval in a 62-bit window and renormalizes, emitting a word, when the width drops below 2^30.
_WORD_BITS, _NARROW_BITS = 32, 30
_NARROW = 1 << _NARROW_BITS
_FULL_RANGE = (1 << _WORD_BITS + _NARROW_BITS) - 1


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids in the range ``[0, MAX_VOCAB_SIZE)``."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < MAX_VOCAB_SIZE:
        raise ValueError(f"token ids must lie between 0 and {MAX_VOCAB_SIZE - 1}")
    is_present = np.bincount(ids) > 0
    bitmap = zlib.compress(np.packbits(is_present).tobytes())
    content = _HEADER.pack(len(ids), len(bitmap)) + bitmap
    if len(ids):
        symbols = np.zeros(_block_shape(len(ids)), np.int32)
        symbols.ravel()[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(
            ids
        )
        lengths, words = _encode_lanes(
            np.pad(symbols.T, ((2, 0), (0, 0))).copy(),
            _ProbabilityModel(np.count_nonzero(is_present)),
        )
        content += lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return zlib.crc32(content).to_bytes(4, "little") + content


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raise ``ValueError`` if it is corrupt or truncated."""
    content = block[4:]
    if len(content) < _HEADER.size or zlib.crc32(content) != int.from_bytes(
        block[:4], "little"
    ):
        raise ValueError("a block of token ids does not match its checksum")
    n_ids, bitmap_size = _HEADER.unpack_from(content)
    if not n_ids:
        return np.empty(0, np.int32)
    lanes_offset = _HEADER.size + bitmap_size
    bitmap = np.frombuffer(
        zlib.decompress(content[_HEADER.size : lanes_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)
    n_lanes, n_steps = _block_shape(n_ids)
    lengths = np.frombuffer(content, "<u2", n_lanes, lanes_offset)
    words = np.frombuffer(content, "<u4", offset=lanes_offset + lengths.nbytes)
    return alphabet.take(
        _decode_lanes(
            lengths, words, n_steps, _ProbabilityModel(len(alphabet))
        ).T.ravel()[:n_ids]
    )


class _SuccessorTable:
    """Predicts the next symbol per context. ``advice`` packs each prediction with its confidence in the low bits."""

    def __init__(self, n_contexts: int):
        self.advice = np.zeros(n_contexts, np.int32)
        self._hits = np.zeros(n_contexts, np.float32)
        self._trials = np.zeros(n_contexts, np.float32)

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, is_hit: np.ndarray
    ) -> None:
        """Update hit rates, and switch each context to its latest successor if that predicts at least as well."""
        predicted = self.advice >> _CONFIDENCE_BITS
        last_indices = np.zeros(len(self.advice), np.intp)
        np.maximum.at(last_indices, contexts, np.arange(len(contexts)))
        candidates = symbols.take(last_indices)
        is_candidate_hit = candidates.take(contexts) == symbols
        trials, hits, candidate_hits = (
            np.bincount(subset, minlength=len(last_indices)).astype(np.float32)
            for subset in (
                contexts,
                contexts.compress(is_hit),
                contexts.compress(is_candidate_hit),
            )
        )
        self._trials += trials
        self._hits += hits
        # Each candidate has one hit by construction; discount it to avoid selection bias.
        candidate_hits -= 1
        is_better = (candidate_hits * self._trials >= self._hits * trials) & (
            trials > 0
        )
        to_replace = np.flatnonzero(is_better & (candidates != predicted))
        for state, updates in (
            (predicted, candidates),
            (self._hits, candidate_hits),
            (self._trials, trials),
        ):
            state[to_replace] = updates[to_replace]
        confidence = (
            np.sqrt(self._hits / (self._trials + 1)) * (_MAX_CONFIDENCE + 0.5)
        ).astype(np.int32)
        self.advice = predicted << _CONFIDENCE_BITS | confidence


class _Prediction(NamedTuple):
    """Order-1 and order-2 contexts and predictions per position. ``situations`` indexes the mixing weights."""

    first_context: np.ndarray
    second_context: np.ndarray
    first_guess: np.ndarray
    second_guess: np.ndarray
    situations: np.ndarray


class _ProbabilityModel:
    """Distributes a total frequency of 2^total_bits: scaled order-0 counts, plus extra mass on each predicted symbol."""

    def __init__(self, n_symbols: int):
        self._table_bits = min(
            int(n_symbols).bit_length() + 4, _NARROW_BITS - _WEIGHT_BITS
        )
        self.total_bits = self._table_bits + _WEIGHT_BITS
        self._counts = np.zeros(n_symbols, np.int64)
        self._orders = _SuccessorTable(n_symbols), _SuccessorTable(2**_PAIR_SLOT_BITS)
        # Outcome counts per mixer context: both orders missed, only order 1 hit, order 2 hit.
        self._outcomes = np.tile([8, 0, 0], (2 << 2 * _CONFIDENCE_BITS, 1))
        self._quantize()

    def predict(self, prev2: np.ndarray, prev1: np.ndarray) -> _Prediction:
        """Predict the next symbol from each pair of preceding symbols."""
        pair_hash = (
            prev2.view(np.uint32) * np.uint32(0x2F0B4C47) + prev1.view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        contexts = prev1.astype(np.intp), (pair_hash >> 32 - _PAIR_SLOT_BITS).astype(
            np.intp
        )
        order1, order2 = (
            table.advice.take(context) for table, context in zip(self._orders, contexts)
        )
        predicted = order1 >> _CONFIDENCE_BITS, order2 >> _CONFIDENCE_BITS
        mixer_contexts = (
            (order1 & _MAX_CONFIDENCE) << _CONFIDENCE_BITS | order2 & _MAX_CONFIDENCE
        ) << 1 | (predicted[0] == predicted[1])
        return _Prediction(*contexts, *predicted, mixer_contexts.astype(np.intp))

    def intervals(
        self, prediction: _Prediction, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's cumulative frequency interval."""
        return self._intervals(
            prediction, symbols, *self._weights.take(prediction.situations, axis=1)
        )

    def symbols_at(
        self, prediction: _Prediction, cum_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbols at the given cumulative frequencies, along with their ``intervals``.

        Subtracting the prediction mass below a cumulative frequency maps it into the scaled order-0 table.
        """
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        order1 = prediction.first_guess
        order2 = prediction.second_guess
        scale, order1_mass, order2_mass = weights = self._weights.take(
            prediction.situations, axis=1
        )
        order1_offset = (
            cum_freqs
            - scale * self._starts.take(order1)
            - order2_mass * (order2 < order1)
        )
        order2_offset = (
            cum_freqs
            - scale * self._starts.take(order2)
            - order1_mass * (order1 <= order2)
        )
        mass_below = np.minimum(np.maximum(order1_offset, 0), order1_mass) + np.minimum(
            np.maximum(order2_offset, 0), order2_mass
        )
        symbols = self._owners.take((cum_freqs - mass_below) // scale)
        return symbols, *self._intervals(prediction, symbols, *weights)

    def learn(self, prediction: _Prediction, symbols: np.ndarray) -> None:
        """Update all three orders and their mixing weights from the observed symbols."""
        order1_hit = prediction.first_guess == symbols
        order2_hit = prediction.second_guess == symbols
        outcomes = np.maximum(order1_hit.view(np.uint8), order2_hit.view(np.uint8) * 2)
        self._outcomes += np.bincount(
            prediction.situations * 3 + outcomes, minlength=self._outcomes.size
        ).reshape(-1, 3)
        self._counts += np.bincount(symbols, minlength=len(self._counts))
        self._orders[0].learn(prediction.first_context, symbols, order1_hit)
        self._orders[1].learn(prediction.second_context, symbols, order2_hit)
        self._quantize()

    def _intervals(
        self,
        prediction: _Prediction,
        symbols: np.ndarray,
        scale: np.ndarray,
        *masses: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = scale * self._starts.take(symbols)
        sizes = scale * self._sizes.take(symbols)
        for predicted, mass in zip(
            (prediction.first_guess, prediction.second_guess), masses
        ):
            starts += mass * (predicted < symbols)
            sizes += mass * (predicted == symbols)
        return starts, sizes

    def _quantize(self) -> None:
        """Quantize counts to integer frequencies. Every symbol's frequency and the order-0 weight stay nonzero."""
        cum_counts = np.cumsum(2 * self._counts + 1)
        ends = cum_counts * (2**self._table_bits - len(cum_counts)) // cum_counts[
            -1
        ] + np.arange(1, len(cum_counts) + 1)
        self._sizes = np.diff(ends, prepend=0).astype(np.int32)
        self._starts, self._owners = ends.astype(np.int32) - self._sizes, None
        weights = (self._outcomes.T << _WEIGHT_BITS) // self._outcomes.sum(axis=1)
        weights[0] = 2**_WEIGHT_BITS - weights[1] - weights[2]
        weights[1:] <<= self._table_bits
        self._weights = weights.astype(np.int32, order="C")


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return a block's ``(n_lanes, n_steps)``. The last lane is padded with symbol 0."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _strides(n_steps: int) -> Iterator[range]:
    """Yield the step ranges between model updates. Early ranges are short so the model warms up quickly."""
    start = 0
    while start < n_steps:
        end = min(start + min(start + 1, _MAX_STRIDE), n_steps)
        yield range(start, end)
        start = end


def _context_symbols(symbols: np.ndarray, stride: range) -> list[np.ndarray]:
    """Return the symbols at lags 2, 1 and 0 for each position in a stride. Expects two leading rows of zero padding."""
    return [
        symbols[stride.start + shift : stride.stop + shift].ravel()
        for shift in range(3)
    ]


def _encode_lanes(
    symbols: np.ndarray, model: _ProbabilityModel
) -> tuple[np.ndarray, np.ndarray]:
    n_steps = len(symbols) - 2
    n_lanes = symbols.shape[1]
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((n_steps + 1, n_lanes), np.int64)
    cursors = np.arange(n_lanes)
    for stride in _strides(n_steps):
        prev2, prev1, current = _context_symbols(symbols, stride)
        prediction = model.predict(prev2, prev1)
        for starts, sizes in zip(
            *(
                part.reshape(-1, n_lanes)
                for part in model.intervals(prediction, current)
            )
        ):
            unit_width = width >> model.total_bits
            low += unit_width * starts
            width = unit_width * sizes
            renorm_lanes = np.flatnonzero(width < _NARROW)
            renorm_low = low.take(renorm_lanes)
            positions = cursors.take(renorm_lanes)
            words.put(positions, renorm_low >> _NARROW_BITS)
            cursors[renorm_lanes], low[renorm_lanes] = (
                positions + n_lanes,
                (renorm_low & _NARROW - 1) << _WORD_BITS,
            )
            width[renorm_lanes] <<= _WORD_BITS
        model.learn(prediction, current)

    # Flush one last word that, padded with zeros, falls in the final interval. Then propagate the pending carries.
    words.put(cursors, low + _NARROW - 1 >> _NARROW_BITS)
    lengths = cursors // n_lanes + 1
    for row in range(lengths.max() - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    return (
        lengths,
        words[: lengths.max()]
        .astype(np.uint32)
        .T[np.arange(lengths.max()) < lengths[:, None]],
    )


def _decode_lanes(
    lengths: np.ndarray,
    encoded_words: np.ndarray,
    n_steps: int,
    model: _ProbabilityModel,
) -> np.ndarray:
    n_lanes = len(lengths)
    n_rows = int(lengths.max()) + 2
    words = np.zeros((n_rows, n_lanes), np.uint32)
    words.T[np.arange(n_rows) < lengths[:, None]] = encoded_words
    # The window ends two bits before a word boundary, so each refill spans two words.
    bit_offset = _WORD_BITS - _NARROW_BITS
    code = words[0].astype(np.int64) << _NARROW_BITS | words[1] >> bit_offset
    refills = words[1:-1] << _NARROW_BITS | words[2:] >> bit_offset
    cursors = np.arange(n_lanes)

    width = np.full(n_lanes, _FULL_RANGE)
    symbols = np.zeros((n_steps + 2, n_lanes), np.int32)
    for stride in _strides(n_steps):
        predictions = []
        for step in stride:
            predictions.append(model.predict(symbols[step], symbols[step + 1]))
            unit_width = width >> model.total_bits
            symbols[step + 2], starts, sizes = model.symbols_at(
                predictions[-1], (code // unit_width).astype(np.int32)
            )
            code -= unit_width * starts
            width = unit_width * sizes
            renorm_lanes = np.flatnonzero(width < _NARROW)
            positions = cursors.take(renorm_lanes)
            cursors[renorm_lanes], code[renorm_lanes] = positions + n_lanes, code.take(
                renorm_lanes
            ) << _WORD_BITS | refills.take(positions)
            width[renorm_lanes] <<= _WORD_BITS
        model.learn(
            _Prediction(*map(np.concatenate, zip(*predictions))),
            _context_symbols(symbols, stride)[-1],
        )
    return symbols[2:]
