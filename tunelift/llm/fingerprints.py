"""Document fingerprints based on content-defined chunking.

A rolling gear hash of the last 16 bytes determines candidate chunk boundaries, so an insertion shifts only
nearby boundaries. The boundary threshold is stricter before the target chunk size and looser after it, which
narrows the size distribution; see Xia et al., "FastCDC" (2016). A fingerprint is the set of a
text's chunk digests with their lengths, about one sixth the size of the text.
"""

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName
from tunelift.llm.batches import run_starts
from tunelift.llm.words import GOLDEN_RATIO_64, mix64

GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(np.uint16)
_CHUNK_DTYPE = np.dtype([("digest", "<u8"), ("length", "<u2")])


def fingerprint(text: ColumnOrName, normal_size: int = 64) -> Column:
    """Return a deterministic Base64 fingerprint of the full text, or "" if the text is null or empty.

    Chunks range from a quarter to four times ``normal_size`` bytes. Fingerprints are comparable only if
    they were computed with the same ``normal_size``.
    """
    if not 4 <= normal_size <= 8192:
        raise ValueError("normal_size must lie between 4 and 8192 bytes")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _fingerprint(x.as_py() or b"", normal_size)
                for x in texts.cast(pa.binary())
            ),
            pa.string(),
        )

    return F.arrow_udf(compute_fingerprints, "string")(text)


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the length-weighted fraction, in [0, 1], of the ``query`` fingerprint's chunks found in ``reference``.

    Null is treated as empty. An empty fingerprint is contained only in another empty fingerprint.
    """

    def compute_containment(queries: pa.Array, references: pa.Array) -> pa.Array:
        pairs = zip(queries, references)
        return pa.array(
            (
                _containment(left.as_py() or "", right.as_py() or "")
                for left, right in pairs
            ),
            pa.float64(),
        )

    return F.arrow_udf(compute_containment, "double")(query, reference)


def content_defined_chunks(data: bytes, normal_size: int = 64) -> list[bytes]:
    """Split ``data`` into chunks at content-defined boundaries."""
    # Vectorized form of hash = 2 * hash + GEAR[byte]: each pass doubles the window size.
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    base_threshold = 2**16 // normal_size
    find_strict, find_loose = (
        (hashes < limit).tobytes().find
        for limit in (base_threshold // 2, base_threshold * 2)
    )

    chunks = []
    start = 0
    min_size = normal_size // 4
    max_size = normal_size * 4
    while start < len(data):
        target_end = start + normal_size
        end = (
            find_strict(1, start + min_size - 1, target_end) + 1
            or find_loose(1, target_end, start + max_size) + 1
            or start + max_size
        )
        chunks.append(data[start:end])
        start = end
    return chunks


def _fingerprint(data: bytes, normal_size: int) -> str:
    chunks = content_defined_chunks(data, normal_size)
    records = np.empty(len(chunks), _CHUNK_DTYPE)
    records["digest"] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    )
    records["length"] = np.fromiter(map(len, chunks), np.uint16, len(chunks))
    records = records.take(records["digest"].argsort())
    return base64.b64encode(
        records.compress(run_starts(records["digest"])).tobytes()
    ).decode()


def _containment(query: str, reference: str) -> float:
    if not query or not reference:
        return float(query == reference)
    query_chunks, ref_chunks = (
        np.frombuffer(base64.b64decode(x), _CHUNK_DTYPE) for x in (query, reference)
    )
    candidates = ref_chunks["digest"].take(
        ref_chunks["digest"].searchsorted(query_chunks["digest"]), mode="clip"
    )
    return (
        query_chunks["length"][candidates == query_chunks["digest"]].sum()
        / query_chunks["length"].sum()
    )
