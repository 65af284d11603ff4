"""Queries that run the corpus operators with production settings on a directory of corpus tables.

Tokenizer files are read from the directory in the TOKENIZER_DIR environment variable, unless one is passed explicitly.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.llm import curriculum
from tunelift.llm.backoff import backoff_scores
from tunelift.llm.batches import value_lengths
from tunelift.llm.embedding_dedup import embedding_groups
from tunelift.llm.language import fit_language_model, identify_languages
from tunelift.llm.near_dedup import near_duplicate_groups
from tunelift.llm.quality import fit_quality_model, score_quality
from tunelift.llm.sampling import fold_by_doc_id
from tunelift.llm.sentence_pieces import PieceModel, encode_pieces
from tunelift.llm.tables import read_corpus_table
from tunelift.llm.text_encoder import TextEncoder
from tunelift.llm.token_files import read_token_files, write_token_files
from tunelift.storage.workspace import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out_for_language() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return fold_by_doc_id(4) == 2


def held_out_for_quality() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from quality model training."""
    return fold_by_doc_id(5) == 0


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources on a schedule from equal weights to weights 1, 2, 3, and report how much of each document is used."""
    sizes = curriculum.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    targets = curriculum.source_targets(sizes, curriculum.cycling_schedules(sizes))
    path = scratch_path(spark, "mix")
    curriculum.sort_in_training_order(
        sizes, curriculum.place_documents(sizes, targets)
    ).write.parquet(path)

    usage_aggs = F.sum("size").alias("taken"), F.sort_array(
        F.collect_list("position")
    ).alias("positions")
    doc_usage = spark.read.parquet(path).groupBy("doc_id").agg(*usage_aggs)
    source_targets = targets.withColumnRenamed("source", "aimed")
    joined = (
        sizes.join(source_targets, F.col("source").eqNullSafe(F.col("aimed")))
        .join(doc_usage, "doc_id", "left")
        .fillna(0, "taken")
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.93."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model of the corpus."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out_for_language()
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "ambiguous"
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and return each one's location and checksum."""

    def compute_digests(token_lists: pa.ListArray) -> list:
        return [
            value_lengths(token_lists),
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists],
        ]

    path = scratch_path(spark, "tokens")
    encoder = TextEncoder(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), word_by_word=True
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, encoder, END_OF_DOCUMENT
    )
    return read_token_files(
        spark, path, "n_tokens bigint, ids_crc32 bigint", compute_digests
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether they decode to the original text."""
    model = PieceModel(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on the labeled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~held_out_for_quality()),
    )
    return score_quality(docs, model).select(
        "doc_id", held_out_for_quality().alias("held_out"), "score", "predicted"
    )
