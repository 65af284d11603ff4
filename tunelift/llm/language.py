"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. For each bit, a logistic classifier over hashed
character n-grams separates the +1 languages from the -1 languages. The predicted language is the one whose
codeword minimizes the loss over the classifiers' margins, with each bit weighted by its held-out
accuracy for that language, so a few misclassified bits are tolerated.

See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes"
(1995), and Escalera et al., "Loss-Weighted Decoding for Error-Correcting Output Coding" (2008).
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.llm.batches import run_starts, with_arrow_columns
from tunelift.llm.sampling import balanced_sample
from tunelift.storage.workspace import IntermediateTables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17

# The sample is sharded round-robin. The last shard is held out, and the models fit on the others are averaged.
_NUM_SHARDS = 5
_NUM_EPOCHS = 3
_LEARNING_RATE = 0.5
# Each training text is augmented with one random excerpt of each of these lengths, in words.
_EXCERPT_WORDS = (1, 2, 4, 8, 20)
_SPACE = np.uint32(32)
_MULTIPLIER = np.uint32(0x9E3779B1)

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` and ``reliability`` have a row per language, ``weights`` per feature; all have a column per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins into per-language probabilities."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Apply a softmax temperature, since the bits in which two codewords differ are highly correlated.
        odds = np.exp((losses.min() - losses) / max(1, len(margins) / 2))
        return odds / odds.sum()

    def predictions(self, texts: pa.Array) -> list[tuple]:
        """Return three columns: the predicted language, its probability, and its margin over the runner-up."""
        return list(zip(*map(self._predict, texts.to_pylist())))

    def _predict(self, text: str | None) -> tuple[str, float, float]:
        indices, values = ngram_features(text or "")
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        probabilities = self.decode(values @ self.weights.take(indices, axis=0))
        second_best, best = np.sort(np.append(probabilities, 0))[-2:]
        return self.languages[probabilities.argmax()], best, best - second_best


def fit_language_model(docs: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_rows`` documents, balanced across languages.

    Rows where either column is null are skipped. A few hundred rows per language are enough.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset="text")
    sample, languages = balanced_sample(labelled, "lang", sample_rows)
    codebook = codewords(len(languages))
    weights = np.zeros((2**FEATURE_BITS, codebook.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(
            tuple(languages), codebook, weights, np.ones(codebook.shape)
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "values": [
                    _fit_bit_classifiers(
                        list(_generate_examples(shard, languages)), codebook
                    ).tobytes()
                ]
            }
        )

    def evaluate_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "values": [
                    _bit_accuracy(
                        _generate_examples(shard, languages), codebook, weights
                    ).tobytes()
                ]
            }
        )

    def average_over_shards(shards: DataFrame, func, default: np.ndarray) -> np.ndarray:
        by_shard = shards.repartitionById(_NUM_SHARDS, "shard").groupBy("shard")
        results = sorted(by_shard.applyInArrow(func, "values binary").collect())
        arrays = [
            np.frombuffer(row["values"], np.float32).reshape(default.shape)
            for row in results
        ]
        return np.mean(arrays or [default], axis=0)

    with IntermediateTables() as intermediates:
        sanitized = sample.withColumn("text", F.make_valid_utf8("text"))
        sharded = intermediates.write(
            sanitized.withColumn("shard", (F.col("turn") - 1) % _NUM_SHARDS)
        )
        is_holdout = F.col("shard") == _NUM_SHARDS - 1
        weights = average_over_shards(sharded.filter(~is_holdout), fit_shard, weights)
        accuracy = average_over_shards(
            sharded.filter(is_holdout), evaluate_shard, np.ones(codebook.shape)
        )
    return LanguageModel(
        tuple(languages),
        codebook,
        weights,
        accuracy / accuracy.mean(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``margin`` over the runner-up, and ``ambiguous``.

    Each row is classified independently on its full text, so duplicates get the same result. Text that is null or
    has no letters is ``und`` with score 0, as is any text if the model has no languages. Ties are broken by
    language name. A margin below ``min_margin`` is ambiguous. Invalid UTF-8 is read as U+FFFD.
    Existing columns with these names are overwritten.
    """
    text = F.make_valid_utf8("text")
    predicted = with_arrow_columns(
        docs, model.predictions, "lang_pred string, score double, margin double", text
    )
    return predicted.withColumn("ambiguous", F.col("margin") < min_margin)


def codewords(n_languages: int) -> np.ndarray:
    """Return a +1/-1 row per language: an exhaustive code for up to six, otherwise a well-separated random code."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1.0 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced = np.resize([1.0, -1.0], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), axis=1
    )
    candidates = (rng.permuted(balanced, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def ngram_features(text: str) -> Features:
    """Return hashed feature indices and L2-normalized log counts for n-grams of letters and word boundaries."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter, is_word_char = _character_classes()
    if not is_letter.take(code_points).any():
        return np.empty(0, np.intp), np.empty(0, np.float32)
    word_mask = is_word_char.take(code_points)
    code_points = np.where(word_mask, code_points, _SPACE)[
        word_mask | run_starts(word_mask)
    ]

    hashes = [code_points * _MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length:])
            * _MULTIPLIER
        )
    indices = np.sort(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    run_offsets = np.flatnonzero(run_starts(indices))
    values = 1 + np.log(np.diff(run_offsets, append=len(indices)), dtype=np.float32)
    return indices[run_offsets].astype(np.intp), values / np.sqrt(values @ values)


@cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by code point: letters, and letters or combining marks."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    return categories == "L", (categories == "L") | (categories == "M")


def _generate_examples(
    shard: pa.Table, languages: list[str]
) -> Iterator[tuple[Features, int]]:
    rng = np.random.default_rng(0)
    for row in shard.sort_by(
        [("turn", "ascending"), ("lang", "ascending")]
    ).to_pylist():
        words = row["text"].split()
        starts = {
            length: rng.integers(len(words) - length)
            for length in _EXCERPT_WORDS
            if length < len(words)
        }
        excerpts = [
            " ".join(words[start : start + length]) for length, start in starts.items()
        ]
        for features in map(ngram_features, [row["text"], *excerpts]):
            if len(features[0]):
                yield features, languages.index(row["lang"])


def _fit_bit_classifiers(
    examples: list[tuple[Features, int]], codebook: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit, training all of them together with AdaGrad."""
    weights = np.zeros((2**FEATURE_BITS, codebook.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-2)
    targets = (codebook > 0).astype(np.float32)
    for i in np.random.default_rng(0).permutation(len(examples) * _NUM_EPOCHS):
        (indices, values), language = examples[i % len(examples)]
        active_weights = weights.take(indices, axis=0)
        gradient = np.outer(
            values, (1 + np.tanh(values @ active_weights / 2)) / 2 - targets[language]
        )
        squared_grad_sums[indices] = updated_sums = (
            squared_grad_sums.take(indices, axis=0) + gradient**2
        )
        weights[indices] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
            updated_sums
        )
    return weights


def _bit_accuracy(
    examples: Iterator[tuple[Features, int]], codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy per language, smoothed by adding one correct prediction."""
    n_correct = np.ones(codebook.shape, np.float32)
    n_total = np.ones((len(codebook), 1), np.float32)
    for (indices, values), language in examples:
        n_correct[language] += (
            codebook[language] * (values @ weights.take(indices, axis=0)) > 0
        )
        n_total[language] += 1
    return n_correct / n_total
