"""Batched Viterbi segmentation of words into vocabulary pieces.

Words of equal length are processed together, one character at a time. The hashes of the substrings
ending at that character are looked up in the sorted piece hashes, and the best-scoring candidate for
each word is stored as a backpointer.

A unigram model scores the pieces of a path. A BPE model scores its transitions instead: a sequence of
pieces is the BPE output if and only if every adjacent pair, encoded in isolation, gives the same two pieces.
Exactly one path therefore has no invalid transition, and it matches the BPE output. This also allows very
long words to be split into short windows, whose paths are correct if the transitions between them are valid.
"""

import math
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from tunelift.llm.batches import lengths_to_offsets
from tunelift.llm.words import GOLDEN_RATIO_64

# These sentinels index the two extra entries at the end of every per-piece table.
UNKNOWN, NO_PIECE = -1, -2

_UNKNOWN_PENALTY = 10
_MEMO_BITS = 22
_CODE_POINT_BITS = 21

_WINDOW = 240
_WHOLE_WORD = 2**31
# Per retry: how far to search before and after an invalid window boundary, and the window size. Repetitive text
# needs windows aligned with its pieces, so window sizes have many divisors. The last retry searches the whole word.
_RETRIES = (
    (16, 16, _WHOLE_WORD),
    (96, 96, _WHOLE_WORD),
    (32, _WHOLE_WORD, 5040),
    (96, 96, _WHOLE_WORD),
    (2000, 2000, _WHOLE_WORD),
    (_WHOLE_WORD, _WHOLE_WORD, _WHOLE_WORD),
)

# Start and end offsets of character spans.
Spans = tuple[np.ndarray, np.ndarray]


class UnigramSegmenter:
    """Finds the highest-scoring segmentation. ``scores`` is indexed by id, and ties go to the longer last piece."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._lengths = np.ones(len(scores) + 2, np.intp)
        self._hashes = np.zeros(len(scores) + 2, np.uint64)
        vocab_ids = np.array(list(ids.values()), np.int32)
        self._lengths[vocab_ids], self._hashes[vocab_ids] = list(map(len, ids)), list(
            map(_hash, ids)
        )
        self._longest = int(self._lengths.max())
        self._ids_by_key = vocab_ids[self._hashes[vocab_ids].argsort()]
        self._keys = self._hashes[self._ids_by_key]
        self._scores = np.append(
            scores, [-math.inf, scores[vocab_ids].min() - _UNKNOWN_PENALTY]
        )
        bigrams = {
            ord(left) << _CODE_POINT_BITS | ord(right)
            for piece in ids
            for left, right in pairwise(piece)
        }
        self._neighbours = np.array(sorted(bigrams | {0}), np.uint64)

    def segment(self, code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point of the concatenated words, or UNKNOWN or NO_PIECE."""
        # Also split words at character bigrams that occur in no piece, which leaves few long words.
        code_points = code_points.astype(np.uint64)
        bigrams = np.roll(code_points, 1) << _CODE_POINT_BITS | code_points
        is_start = (
            self._neighbours.take(self._neighbours.searchsorted(bigrams), mode="clip")
            != bigrams
        )
        is_start[lengths_to_offsets(word_lengths)[:-1]] = True
        ids_by_end = np.empty(len(code_points), np.int32)
        self._search_words(
            code_points,
            np.append(np.flatnonzero(is_start), len(code_points)),
            ids_by_end,
        )
        return ids_by_end

    def _search_words(
        self, code_points: np.ndarray, word_bounds: np.ndarray, ids_by_end: np.ndarray
    ) -> None:
        self._search(code_points, (word_bounds[:-1], word_bounds[1:]), ids_by_end)

    def _search(
        self, code_points: np.ndarray, spans: Spans, ids_by_end: np.ndarray
    ) -> None:
        """Segment each span as an independent word, writing the piece ids into ``ids_by_end``."""
        starts, ends = spans
        lengths = ends - starts
        for length in np.unique(lengths):
            positions = starts[lengths == length] + np.arange(length)[:, None]
            ids_by_end[positions] = self._best_paths(code_points[positions])

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Like ``segment``, but for a matrix with one word per column."""
        length, n_words = code_points.shape
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), UNKNOWN, np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        word_indices = np.arange(n_words)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            hashes[starts] = hashes[starts] * GOLDEN_RATIO_64 + (
                code_points[end - 1] + 1
            )
            candidates = self._find(hashes[starts])
            candidates[-1] = np.maximum(candidates[-1], UNKNOWN)
            path_scores = best_scores[starts] + self._gains(
                last_piece[starts], candidates
            )
            best_indices = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_indices, word_indices],
                candidates[best_indices, word_indices],
            )

        cursors = np.full(n_words, length)
        for end in range(length, 0, -1):
            on_path = cursors == end
            cursors -= self._lengths[last_piece[end]] * on_path
            last_piece[end, ~on_path] = NO_PIECE
        return last_piece[1:]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.minimum(self._keys.searchsorted(hashes), len(self._keys) - 1)
        return np.where(
            self._keys[indices] == hashes, self._ids_by_key[indices], NO_PIECE
        )

    def _gains(self, previous: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the score added by extending a path that ends in ``previous`` with each candidate."""
        return self._scores[candidates]


class MergeSegmenter(UnigramSegmenter):
    """Finds the BPE segmentation: the result of repeatedly merging the best-scoring adjacent pair, leftmost first."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        # For each piece and step of its merge sequence: the score of the next merge, and the first and last part.
        shape = len(scores) + 2, max(map(len, ids))
        self._next_merge = np.full(shape, -math.inf, np.float32)
        self._first_part = np.zeros(shape, np.int32)
        self._last_part = np.zeros(shape, np.int32)
        piece_scores = dict(zip(ids, scores[list(ids.values())].tolist()))
        reachable = {}
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first_part[piece_id, step], self._last_part[piece_id, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                merge_scores = [
                    piece_scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-math.inf)) == -math.inf:
                    break
                self._next_merge[piece_id, step], index = (
                    best_score,
                    merge_scores.index(best_score),
                )
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 1:
                reachable[piece] = piece_id
        super().__init__(reachable, scores)
        self._shifts = GOLDEN_RATIO_64 ** self._lengths.astype(np.uint64)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Hash-indexed cache of recent transitions. Each entry packs an id pair with a validity flag in the low bit."""
        return np.full(2**_MEMO_BITS, -1)

    def _search_words(
        self, code_points: np.ndarray, word_bounds: np.ndarray, ids_by_end: np.ndarray
    ) -> None:
        """Segment words in windows, then retry around each window boundary that has an invalid transition."""
        spans = _split_spans((word_bounds[:-1], word_bounds[1:]), _WINDOW)
        self._search(code_points, spans, ids_by_end)
        for before, after, window_size in _RETRIES:
            span_bounds = np.concatenate(spans)
            window_bounds = np.unique(
                span_bounds[
                    np.isin(span_bounds, word_bounds, invert=True, kind="table")
                ]
            )
            piece_bounds = np.append(0, np.flatnonzero(ids_by_end != NO_PIECE) + 1)
            next_bounds = piece_bounds[
                piece_bounds.searchsorted(window_bounds, "right")
            ]
            invalid_bounds = window_bounds[
                self._gains(ids_by_end[window_bounds - 1], ids_by_end[next_bounds - 1])
                < 0
            ]
            if not len(invalid_bounds):
                return
            spans = _split_spans(
                _boundary_context_spans(
                    invalid_bounds, before, after, word_bounds, piece_bounds
                ),
                window_size,
            )
            self._search(code_points, spans, ids_by_end)

    def _gains(self, previous: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        gains = np.where(candidates == NO_PIECE, -math.inf, 0.0)
        is_transition = (previous >= 0) & (candidates >= 0)
        pairs = (
            previous[is_transition].astype(np.int64) * len(self._scores)
            + candidates[is_transition]
        )
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._memo[slots]
        if (is_miss := entries >> 1 != pairs).any():
            unique_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            new_entries = unique_pairs << 1 | self._stay_apart(
                *np.divmod(unique_pairs, len(self._scores))
            )
            self._memo[slots[is_miss]] = entries[is_miss] = new_entries[inverse]
        gains[is_transition] = np.where(entries & 1, 0.0, -math.inf)
        return gains

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merge sequences, returning True where no merge across their boundary takes priority."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._next_merge.shape[1]
        right = right * self._next_merge.shape[1]
        while len(pending):
            last = self._last_part.take(left)
            first = self._first_part.take(right)
            cross_score = self._scores[
                self._find(
                    self._hashes[last] * self._shifts[first] + self._hashes[first]
                )
            ]
            left_score = self._next_merge.take(left)
            right_score = self._next_merge.take(right)
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_score, right_score) > -math.inf
            )
            left = (left + (left_score >= right_score))[is_active]
            right = (right + (left_score < right_score))[is_active]
            pending = pending[is_active]
        return is_valid


def _split_spans(spans: Spans, length: int) -> Spans:
    """Split each span into windows of at most ``length`` characters."""
    starts, ends = spans
    counts = -((starts - ends) // length)
    window_starts = np.repeat(
        starts - length * lengths_to_offsets(counts)[:-1], counts
    ) + length * np.arange(counts.sum())
    return window_starts, np.minimum(window_starts + length, np.repeat(ends, counts))


def _boundary_context_spans(
    window_bounds: np.ndarray,
    before: int,
    after: int,
    word_bounds: np.ndarray,
    piece_bounds: np.ndarray,
) -> Spans:
    """Return the span around each boundary, clipped to its word and expanded to whole pieces. Overlaps are merged."""
    word_indices = word_bounds.searchsorted(window_bounds)
    starts = piece_bounds[
        piece_bounds.searchsorted(
            np.maximum(window_bounds - before, word_bounds[word_indices - 1]), "right"
        )
        - 1
    ]
    ends = piece_bounds[
        piece_bounds.searchsorted(
            np.minimum(window_bounds + after, word_bounds[word_indices])
        )
    ]
    is_disjoint = starts[1:] >= ends[:-1]
    return starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(GOLDEN_RATIO_64) + ord(character) + 1) % 2**64
    return value
