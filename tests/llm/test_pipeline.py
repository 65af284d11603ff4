"""Test that each stage's results propagate to the end of the corpus pipeline."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparison import create_df, records
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tunelift.llm.queries import PIECE_MODEL, tokenizer_file
from tunelift.llm.tables import CORPUS_TABLES, read_corpus_table
from tunelift.storage.workspace import materialized


def test_each_stage_produces_expected_output(spark, sample_dir):
    edge_case_rows = [
        (-i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    edge_case_docs = create_df(spark, CORPUS_TABLES["documents"], edge_case_rows)
    docs = with_conflicting_columns(
        read_corpus_table(spark, sample_dir, "documents").union(edge_case_docs),
        "score",
        "position",
        "original",
    )
    columns = docs.columns
    rows_by_stage = {"input": records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialized(stage(spark, docs, sample_dir))
        rows_by_stage[name] = records(docs)
    ids = {
        name: {row["doc_id"] for row in rows} for name, rows in rows_by_stage.items()
    }
    assert (
        ids["input"]
        > ids["quality"]
        > ids["language"]
        > ids["near_duplicates"]
        > ids["mixing"]
    )

    labels = read_table_rows(sample_dir, "labels")
    good_ids, bad_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (1, 0)
    )
    assert len(good_ids & ids["language"]) >= 0.98 * len(good_ids) and len(
        bad_ids & ids["quality"]
    ) <= 0.1 * len(bad_ids)
    assert all(any(map(str.isalpha, row["text"])) for row in rows_by_stage["language"])
    assert (
        max(Counter(row["text"] for row in rows_by_stage["near_duplicates"]).values())
        == 1
    )

    doc_counts = Counter(row["doc_id"] for row in rows_by_stage["sentencepiece"])
    assert (
        doc_counts == Counter(row["doc_id"] for row in rows_by_stage["mixing"])
        and 2 <= max(doc_counts.values()) <= 3
    )
    texts = {row["doc_id"]: row["text"] for row in rows_by_stage["input"]}
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    assert all(
        processor.decode(row["token_ids"]) == texts[row["doc_id"]]
        for row in rows_by_stage["sentencepiece"]
    )


def test_encoding_preserves_mix_order(spark, sample_dir, as_if_large):
    mixed = corpus_pipeline.mix_sources(
        spark, read_corpus_table(spark, sample_dir, "documents"), sample_dir
    )
    encoded = materialized(
        corpus_pipeline.encode(spark, materialized(mixed), sample_dir)
    )
    actual = sorted(map(tuple, encoded.select("training_index", "doc_id").collect()))
    assert actual == list(
        enumerate(row["doc_id"] for row in mixed.select("doc_id").collect())
    )


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        create_df(spark, CORPUS_TABLES[name], []).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
