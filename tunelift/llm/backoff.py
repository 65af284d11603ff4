"""Score documents with a stupid-backoff n-gram model of the whole corpus.

The model is never materialized on a single node. Scoring consists of one aggregation and two joins:

1. Documents are hash-partitioned into blocks. Each block extracts its n-grams, pre-aggregates their
   counts, and hash-partitions them into shards.
2. Each shard sums its part of the count table and joins the totals to the n-grams that it received.
3. Each block joins the totals to the words of its documents, and sums their scores per document.

A block emits each distinct n-gram once, so no word or passage becomes a hot key. The data for each
(block, shard) pair is shuffled as a single row of packed integers, a third of the size of one row per
n-gram. Within a shard, an n-gram is keyed by 40 bits of its hash. The shard count scales with the
corpus, so at any size about one n-gram in a million shares its count because of a hash collision.

See Brants et al., "Large Language Models in Machine Translation" (2007).
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tunelift.llm import varints
from tunelift.llm.batches import lengths_to_offsets, run_starts
from tunelift.llm.words import GOLDEN_RATIO_64, mix64, word_hashes

_KEY_BITS = 40
_MAX_SHARDS = 2 ** (63 - _KEY_BITS)
# Key of the zero-length n-gram, whose count is the number of words in the corpus.
_EMPTY_NGRAM = 0


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    train_filter: Column | None = None,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (sum of natural-log word scores) and ``perplexity`` per row.

    A word scores count(n-gram) / count(its context) for the longest n-gram ending in it, of up to
    ``order`` words, that occurs in *another* row (leave-one-out). Each backoff step multiplies the score
    by ``discount``. An out-of-vocabulary word is discounted once more, from a base score of
    1 / (1 + the words in other rows). Words are compared as bytes, valid UTF-8 or not, ignoring ASCII case.

    If ``train_filter`` is given, only matching rows contribute to the model, such as those from a trusted source.
    A null or blank text has no words, a log score of 0 and a null perplexity. Duplicate rows count toward each other's
    scores, like any duplicate text. Other columns are not read. A task holds about ``block_bytes`` of text at a time.
    Duplicate texts are distributed across blocks by ID; rows that also share an ID stay in one block.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "order must be at least 1, and discount above 0 and not above 1"
        )
    is_counted = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", is_counted.alias("counted")
    )
    n_blocks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    n_shards = min(n_blocks, _MAX_SHARDS)

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _count_block_ngrams(block, order, n_shards)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, order, discount, n_shards)

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        """Group by ``key``. Blocks and shards are evenly sized, so assign them to partitions round-robin, not by hash."""
        return df.repartitionById(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
        ).groupBy(key)

    bucketed = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    )
    blocks = repartition_and_group(
        "block",
        bucketed.withColumn("text", F.arrow_udf(_compress_texts, "binary")("text")),
    )
    ngrams = blocks.applyInArrow(
        count_ngrams, "block int, shard int, gaps binary, counts binary"
    )
    totals = repartition_and_group("shard", ngrams).applyInArrow(
        _aggregate_shard_counts, "block int, shard int, totals binary"
    )
    cogrouped = blocks.cogroup(repartition_and_group("block", totals))
    scores = cogrouped.applyInArrow(
        score, "doc_id bigint, n_words bigint, log_score double"
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd before the shuffle. The shuffle codec alone leaves them about 50% larger."""
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        (compress(text.as_py() or b"") for text in texts.cast(pa.binary())), pa.binary()
    )


def _decompress_texts(compressed: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.binary(),
    ).view(pa.string())


class _Ngrams:
    """The n-grams of a block, shortest first. For each length, ``ends`` is a mask of the positions where one ends."""

    def __init__(self, block: pa.Table, order: int, n_shards: int):
        words, self.n_words = word_hashes(_decompress_texts(block["text"]))
        self.row_of_word = np.repeat(
            np.arange(block.num_rows, dtype=np.int32), self.n_words
        )
        positions = (
            np.arange(len(words)) - lengths_to_offsets(self.n_words)[self.row_of_word]
        )
        self.ends = [positions >= context_length for context_length in range(order)]

        keys, hashes = [], np.zeros_like(words)
        for end_mask in self.ends:
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + words)
            keys.append(
                (hashes[end_mask] % np.uint64((n_shards << _KEY_BITS) - 1)).view(
                    np.int64
                )
                + 1
            )
        self.keys = np.concatenate(keys)
        self.rows = np.concatenate(
            [self.row_of_word[end_mask] for end_mask in self.ends]
        )
        self.counted = block["counted"].to_numpy()


def _count_block_ngrams(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Return one row per shard with the block's distinct keys in that shard, delta-encoded, and their counts."""
    ngrams = _Ngrams(block, order, n_shards)
    # Pack each occurrence's "counted" flag into the lowest bit to carry it through the sort.
    flagged_keys = np.sort(
        ngrams.keys.view(np.uint64) << 1 | ngrams.counted[ngrams.rows]
    )
    key_starts = np.flatnonzero(run_starts(flagged_keys >> 1))
    keys = np.append(_EMPTY_NGRAM, (flagged_keys[key_starts] >> 1).view(np.int64))
    counts = np.append(
        ngrams.n_words[ngrams.counted].sum(),
        np.add.reduceat((flagged_keys & 1).view(np.int64), key_starts),
    )

    shards = (keys >> _KEY_BITS).astype(np.int32)
    shard_starts = np.flatnonzero(run_starts(shards))
    deltas = np.diff(keys, prepend=0)
    sizes = np.diff(shard_starts, append=len(keys))
    deltas[shard_starts] = keys[shard_starts] % 2**_KEY_BITS
    columns = {
        "block": pa.repeat(block["block"][0], len(shard_starts)),
        "shard": shards[shard_starts],
    }
    return pa.table(
        columns
        | {"gaps": varints.pack(deltas, sizes), "counts": varints.pack(counts, sizes)}
    )


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    """Return the corpus-wide counts for each block's keys, preserving their input order."""
    deltas, sizes = varints.unpack(shard["gaps"])
    prefix_sums = lengths_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    count_table = np.zeros(len(unique_keys), np.int64)
    np.add.at(count_table, key_indices, varints.unpack(shard["counts"])[0])
    return shard.select(["block", "shard"]).append_column(
        "totals", varints.pack(count_table[key_indices], sizes)
    )


def _score_block(
    block: pa.Table, shard_totals: pa.Table, order: int, discount: float, n_shards: int
) -> pa.Table:
    ngrams = _Ngrams(block, order, n_shards)
    totals, _ = varints.unpack(shard_totals.sort_by("shard")["totals"])
    other_row_counts = _leave_one_out_counts(ngrams, totals[1:])
    counts_by_length = np.split(
        other_row_counts,
        np.cumsum([np.count_nonzero(end_mask) for end_mask in ngrams.ends]),
    )

    context_counts = (totals[0] - ngrams.n_words * ngrams.counted)[ngrams.row_of_word]
    scores = 1 / (context_counts + 1)
    for end_mask, ngram_counts in zip(ngrams.ends, counts_by_length):
        counts = np.zeros(len(scores), np.int64)
        counts[end_mask] = ngram_counts
        # Only a hash collision can make an n-gram more frequent than its context.
        counts = np.minimum(counts, context_counts)
        scores = np.divide(
            counts,
            context_counts,
            out=np.where(end_mask, discount * scores, scores),
            where=counts > 0,
        )
        context_counts = np.roll(counts, 1)
    log_scores = np.bincount(ngrams.row_of_word, np.log(scores), block.num_rows).astype(
        np.float64
    )
    return pa.table(
        {"doc_id": block["doc_id"], "n_words": ngrams.n_words, "log_score": log_scores}
    )


def _leave_one_out_counts(ngrams: _Ngrams, totals: np.ndarray) -> np.ndarray:
    """Return each n-gram's corpus count minus its own row's contribution. ``totals`` must be in sorted key order."""
    sort_indices = ngrams.keys.argsort(kind="stable")
    keys = ngrams.keys[sort_indices]
    rows = ngrams.rows[sort_indices]
    run_lengths = np.diff(np.flatnonzero(run_starts(keys, rows)), append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[sort_indices] = (
        totals[np.cumsum(run_starts(keys)) - 1]
        - np.repeat(run_lengths, run_lengths) * ngrams.counted[rows]
    )
    return counts
