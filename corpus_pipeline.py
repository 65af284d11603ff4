"""From raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.llm import curriculum
from tunelift.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tunelift.llm.near_dedup import drop_near_duplicates
from tunelift.llm.quality import fit_quality_model, score_quality
from tunelift.llm.queries import (
    PIECE_MODEL,
    held_out_for_language,
    held_out_for_quality,
    tokenizer_file,
)
from tunelift.llm.sentence_pieces import PieceModel, encode_pieces
from tunelift.llm.tables import read_corpus_table
from tunelift.session import build_session
from tunelift.storage.workspace import IntermediateTables, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out_for_quality())
    )
    return (
        score_quality(_wrap_original_row(docs, "text"), model)
        .filter("predicted = 1")
        .select("original.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose language is undetermined or ambiguous."""
    predictions = identify_languages(
        _wrap_original_row(docs, "text"),
        fit_language_model(docs.filter(~held_out_for_language())),
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them into training order."""
    sizes = curriculum.document_sizes(docs)
    targets = curriculum.source_targets(sizes, curriculum.cycling_schedules(sizes))
    placements = curriculum.place_documents(sizes, targets)
    return curriculum.sort_in_training_order(
        _wrap_original_row(docs, "doc_id", "source"), placements
    ).select("original.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids, and record its position as ``training_index``."""
    return encode_pieces(
        curriculum.with_training_index(docs), PieceModel(tokenizer_file(PIECE_MODEL))
    ).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared scratch directory.

    If ``output`` is set, the final result is written to that new directory instead and persists after the application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with IntermediateTables(keep=1) as intermediate_tables:
        for stage in intermediate_stages:
            docs = intermediate_tables.write(stage(spark, docs, sf_dir))
        output = output or scratch_path(spark, "corpus")
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def _wrap_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and nest the full row in an ``original`` struct so added columns cannot collide with it."""
    return docs.select(*required_cols, F.struct("*").alias("original"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
