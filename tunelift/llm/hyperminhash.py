"""Word shingles and their HyperMinHash sketches.

Each shingle is hashed to one of 128 buckets. A bucket stores its minimum hash in a 16-bit register: the number
of leading zeros and the 10 bits after the first set bit. This takes a quarter of the space of plain MinHash,
at the cost of random collisions, which the estimator corrects for.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2020).
"""

import numpy as np
import pyarrow as pa

from tunelift.llm.batches import lengths_to_offsets, run_starts
from tunelift.llm.words import GOLDEN_RATIO_64, mix64, word_hashes

BUCKET_BITS, MANTISSA_BITS = 7, 10
NUM_BUCKETS = 2**BUCKET_BITS

_BUCKET_EDGES = np.arange(NUM_BUCKETS, dtype=np.uint64) << (64 - BUCKET_BITS)
# Row k gives the donor bucket that each empty bucket probes on its k-th densification attempt.
_DENSIFICATION_ORDER = (
    mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words, counts = word_hashes(texts)
    # Zero-pad each text so that a short one still yields a full shingle.
    padded = np.insert(words, np.repeat(np.cumsum(counts), width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)
    sizes = np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(lengths_to_offsets(counts + width), sizes)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the registers for a sorted set of hashes; 0 marks an empty bucket."""
    bucket_starts = shingles.searchsorted(_BUCKET_EDGES)
    min_hashes = shingles[bucket_starts[bucket_starts < len(shingles)]]
    mantissa, exponent = np.frexp(
        (min_hashes << BUCKET_BITS >> 11 | 1).astype(np.float64)
    )
    registers = np.zeros(NUM_BUCKETS, "<u2")
    registers[min_hashes >> (64 - BUCKET_BITS)] = (
        53 - exponent + 2 * mantissa
    ) * 2**MANTISSA_BITS
    return registers


def as_registers(sketches: pa.Array) -> np.ndarray:
    """Deserialize sketches into a matrix with one row of registers per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, NUM_BUCKETS)


def band_width(threshold: float, miss_rate: float = 1e-5) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is within ``miss_rate``, or 1."""
    valid_widths = (
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a hash key for each LSH band of each sketch.

    The empty buckets of short texts would all collide, so each is first filled from a non-empty bucket,
    probing in its own random order (Shrivastava, "Optimal Densification", 2017).
    """
    tagged = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        NUM_BUCKETS, dtype=np.uint64
    )
    rows, buckets = np.nonzero(registers == 0)
    for donors in _DENSIFICATION_ORDER:
        has_donor = registers[rows, donors[buckets]] != 0
        tagged[rows[has_donor], buckets[has_donor]] = tagged[
            rows[has_donor], donors[buckets[has_donor]]
        ]
        rows = rows[~has_donor]
        buckets = buckets[~has_donor]

    n_bands = NUM_BUCKETS // width
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for offset in range(width):
        keys = mix64(keys + tagged[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and occupied bucket count for pairs of sketches of non-empty sets."""
    n_matches = np.count_nonzero((left == right) & (left != 0), axis=-1)
    n_occupied = np.count_nonzero(left | right, axis=-1)
    # Independent minima are roughly exponential, and a register near x covers x / 2^MANTISSA_BITS / ln 4 on average.
    left_rate = left_size / NUM_BUCKETS
    right_rate = right_size / NUM_BUCKETS
    total_rate = left_rate + right_rate
    collision_prob = (
        left_rate
        * right_rate
        / total_rate**2
        * (1 - (1 + total_rate) * np.exp(-total_rate))
        / 2**MANTISSA_BITS
        / np.log(4)
    )
    return (
        np.maximum(n_matches - NUM_BUCKETS * collision_prob, 0) / n_occupied,
        n_occupied,
    )


def may_reach_threshold(
    estimate: np.ndarray, n_occupied: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each estimate is at least the threshold minus five standard errors and one bucket."""
    return (
        estimate
        >= threshold
        - 5 * np.sqrt(threshold * (1 - threshold) / n_occupied)
        - 1 / n_occupied
    )


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact Jaccard similarity of two non-empty sorted sets."""
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return intersection_size / (len(left) + len(right) - intersection_size)
