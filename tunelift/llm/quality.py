"""A compression-based document quality classifier.

One Zstandard dictionary is trained on good documents and one on bad ones. Each text is compressed with
both, in short passages so that the dictionary has the same influence throughout the text. The bytes
saved by the good dictionary, per byte of text, are converted to a probability by logistic calibration,
which also accounts for text length and compressibility.

The sample is split into two folds. Each fold's dictionaries are calibrated on the other, held-out
fold, and scoring averages the features from both.
"""

import random
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.llm.batches import with_arrow_columns
from tunelift.llm.sampling import balanced_sample
from tunelift.storage.workspace import IntermediateTables

PASSAGE_BYTES = 256
DICTIONARY_BYTES = 110 * 2**10
_COMPRESSION_LEVEL = 3

# Smoothing term added to every length, so that saving a few bytes on a very short text has little effect.
_SHORT_TEXT_BYTES = 128
# Approximate feature scales: intercept, bytes saved, inverse length and compressed size.
_FEATURE_SCALES = np.array([1, 0.05, 1, 0.25])
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries for each fold, and the calibration weights."""

    dictionaries: tuple[tuple[bytes, bytes], ...]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a single column with the probability that each text is good."""
        features = np.mean(
            [_extract_features(pair, texts) for pair in self.dictionaries], axis=0
        )
        has_content = [bool(text and not text.isspace()) for text in texts.to_pylist()]
        return [np.where(has_content, _logistic(features @ self.weights), 0.0)]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    passages_per_row: int = 16,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Samples at most ``sample_rows`` documents, half from each class, and trains the dictionaries on at most
    ``passages_per_row`` random passages per document. Calibration restores the original class
    proportions. Other label values are ignored, and a document with both labels is treated as bad. With
    no labels, every non-blank text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("good"))
    )
    with IntermediateTables() as staging:
        valid_labels = staging.write(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels, _ = balanced_sample(valid_labels, "good", sample_rows)
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .dropDuplicates(["doc_id"])
        )
        text = F.make_valid_utf8("text").alias("text")
        sample = staging.write(
            sample.select(text, "good", "turn", (F.col("turn") % 2).alias("half"))
        )

        def train(group: pa.Table) -> pa.Table:
            content = _train_dictionary(
                group.sort_by("turn")["text"].combine_chunks(), passages_per_row
            )
            return group.select(["half", "good"])[:1].append_column(
                "content", pa.array([content], pa.binary())
            )

        dictionary_rows = (
            sample.groupBy("half", "good")
            .applyInArrow(train, "half int, good int, content binary")
            .collect()
        )
        contents = {
            (fold, label): bytes(content) for fold, label, content in dictionary_rows
        }
        dictionaries = tuple(
            tuple(contents.get((fold, label), b"") for label in (0, 1))
            for fold in (0, 1)
        )
        compute_features = partial(_out_of_fold_features, dictionaries)
        out_of_fold = with_arrow_columns(
            sample, compute_features, "features array<double>", "text", "half"
        )
        feature_rows = out_of_fold.select("good", "turn", "features").collect()
        return QualityModel(
            dictionaries,
            _calibrate(
                sorted(feature_rows),
                dict(valid_labels.groupBy("good").count().collect()),
            ),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Each row is scored independently on its full text, so duplicate rows get identical results. Null, empty
    and blank texts score 0, and invalid UTF-8 is replaced with U+FFFD. Existing columns with either name
    are overwritten.
    """
    scored = with_arrow_columns(
        docs, model.scores, "score double", F.make_valid_utf8("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _split_passages(texts: pa.Array) -> list[list[bytes]]:
    """Split each text into roughly equal passages of about ``PASSAGE_BYTES`` bytes."""
    split_texts = []
    for data in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        step = len(data) // max(1, round(len(data) / PASSAGE_BYTES)) + 1
        split_texts.append(
            [data[start : start + step] for start in range(0, len(data), step)]
        )
    return split_texts


def _train_dictionary(texts: pa.Array, passages_per_row: int) -> bytes:
    rng = random.Random(0)
    examples = [
        p
        for passages in _split_passages(texts)
        for p in rng.sample(passages, min(len(passages), passages_per_row))
    ]
    rng.shuffle(examples)
    size = min(DICTIONARY_BYTES, sum(map(len, examples)) // 4)
    if size < 8 * PASSAGE_BYTES:
        # Not enough training data; Zstandard also accepts raw content as a dictionary.
        return b"".join(examples)
    return zstandard.train_dictionary(
        size, examples, k=64, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _extract_features(dictionaries: tuple[bytes, bytes], texts: pa.Array) -> np.ndarray:
    split_texts = _split_passages(texts)

    def compute_compressed_sizes(content: bytes) -> np.ndarray:
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            dictionary,
            write_content_size=False,
            write_dict_id=False,
        )
        return np.array(
            [
                sum(map(len, map(compressor.compress, passages)))
                for passages in split_texts
            ]
        )

    bad_sizes, good_sizes = map(compute_compressed_sizes, dictionaries)
    lengths = (
        np.array([sum(map(len, passages)) for passages in split_texts])
        + _SHORT_TEXT_BYTES
    )
    raw_features = np.column_stack(
        [
            lengths,
            bad_sizes - good_sizes,
            np.full(len(split_texts), _SHORT_TEXT_BYTES),
            good_sizes,
        ]
    )
    return raw_features / lengths[:, None] / _FEATURE_SCALES


def _out_of_fold_features(
    dictionaries: tuple, texts: pa.Array, halves: pa.Array
) -> list[list]:
    """Return a single column with each sampled text's features, computed using the other fold's dictionaries."""
    fold0_features, fold1_features = (
        _extract_features(pair, texts) for pair in dictionaries
    )
    return [
        np.where(
            halves.to_numpy()[:, None] == 0, fold1_features, fold0_features
        ).tolist()
    ]


def _calibrate(feature_rows: list, class_counts: dict[int, int]) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, weighting each class by its share of all labels."""
    weights = np.zeros(len(_FEATURE_SCALES))
    if not feature_rows:
        return weights
    labels = np.array([row["good"] for row in feature_rows])
    features = np.array([row["features"] for row in feature_rows])
    sample_weights = (
        np.array([class_counts[label] for label in labels])
        / np.bincount(labels)[labels]
    )
    sample_weights /= sample_weights.mean()
    for _ in range(50):
        probs = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
