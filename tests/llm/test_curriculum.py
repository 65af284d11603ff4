"""Tests for curriculum source targets, whole-document sampling and training order."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tunelift.llm import curriculum
from tunelift.llm.queries import curriculum_mix

SIZES = "doc_id bigint, source string, size bigint"
SCHEDULES = "source string, weights array<double>"


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap source targets and redistribute the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if rate * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    rows = {row["doc_id"]: row for row in records(curriculum_mix(spark, sample_dir))}
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
        sampled_sizes[doc["source"]] += rows[doc["doc_id"]]["taken"]
    targets = reference_capped_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    )
    assert len(rows) == len(docs)
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
    for doc in docs:
        row, size = rows[doc["doc_id"]], len(words_of(doc["text"]))
        assert (row["size"], row["source_size"]) == (size, sizes[doc["source"]])
        assert row["target"] == pytest.approx(targets[doc["source"]])
        assert row["taken"] in (0, size, 2 * size, 3 * size)


def test_excess_over_cap_is_redistributed_and_null_source_sorts_last(
    spark, as_if_large
):
    totals = {"B": 5000, "a": 10, "b": 620, "é": 0, "￿": 900, "😀": 3, None: 400}
    sizes = create_df(
        spark, SIZES, [(doc_id, *item) for doc_id, item in enumerate(totals.items())]
    )
    targets = records(
        curriculum.source_targets(sizes, curriculum.cycling_schedules(sizes))
    )
    expected = reference_capped_targets(
        totals, {source: i % 3 + 1 for i, source in enumerate(totals)}
    )
    assert {row["source"]: row["target"] for row in targets} == pytest.approx(expected)


def test_source_mix_follows_schedules_throughout_training(spark, as_if_large):
    sources = ["fading"] * 3000 + ["rising"] * 800 + [None] * 300 + ["unscheduled"] * 10
    sizes = create_df(
        spark,
        SIZES,
        [(doc_id, source, 5 + doc_id % 11) for doc_id, source in enumerate(sources)],
    )
    schedules = create_df(
        spark,
        SCHEDULES,
        [("fading", [4, 1, 0]), ("rising", [0, 1, 1]), (None, [0, 0, 1])],
    )
    targets = curriculum.source_targets(sizes, schedules, budget=40_000)
    placements = curriculum.place_documents(sizes, targets)
    mix = records(curriculum.sort_in_training_order(sizes, placements))

    assert sum(row["size"] for row in mix) == pytest.approx(40_000, abs=10)
    quarters = [Counter() for _ in range(4)]
    cumulative_size = 0
    for row in mix:
        assert row["position"] == pytest.approx(cumulative_size / 40_000, abs=0.002)
        quarters[min(cumulative_size // 10_000, 3)][row["source"]] += (
            row["size"] / 10_000
        )
        cumulative_size += row["size"]
    assert [quarter["fading"] for quarter in quarters] == pytest.approx(
        [0.875, 0.625, 0.375, 0.125], abs=0.005
    )
    assert [quarter["rising"] for quarter in quarters] == pytest.approx(
        [0.125, 0.375, 0.5, 0.5], abs=0.005
    )
    assert [quarter[None] for quarter in quarters] == pytest.approx(
        [0, 0, 0.125, 0.375], abs=0.005
    )
    assert sorted(
        map(str, curriculum.place_documents(sizes.repartition(3), targets).collect())
    ) == sorted(map(str, placements.collect()))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "no id")
    ] * 2
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, source string, text string", rows),
        "size",
        "position",
        "target",
    )
    sizes = curriculum.document_sizes(docs)
    targets = curriculum.source_targets(
        sizes, create_df(spark, SCHEDULES, [("odd", [1, 1]), (None, [1, 1])]), 10**7, 2
    )
    mix = records(
        curriculum.sort_in_training_order(
            docs, curriculum.place_documents(sizes, targets)
        )
    )
    assert Counter(row["doc_id"] for row in mix) == Counter(
        [row[0] for row in rows if words_of(row[2])] * 2
    )
    assert {row["size"] for row in mix} == {"clash"}
    assert [row["position"] for row in mix] == sorted(row["position"] for row in mix)


@pytest.mark.parametrize("broadcast_files", [0, 1000])
def test_training_index_recovers_order_from_files_of_varying_size(
    spark, tmp_path, as_if_large, broadcast_files
):
    base_docs = create_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id, prose(doc_id, doc_id)) for doc_id in range(300)],
    )
    docs = with_conflicting_columns(
        base_docs, "training_index", "_metadata", "row", "path", "start"
    )
    docs.orderBy("doc_id").write.option("maxRecordsPerFile", 16).parquet(
        path := f"{tmp_path}/sorted"
    )
    stored_docs = spark.read.parquet(path)
    assert [row["doc_id"] for row in records(stored_docs)] != list(range(300))
    indexed = curriculum.with_training_index(stored_docs, broadcast_files)
    assert_same_rows(indexed, docs.withColumn("training_index", docs["doc_id"]))


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_in_memory_rows_are_indexed_in_input_order(spark, texts):
    indexed = records(curriculum.with_training_index(documents(spark, texts)))
    assert sorted((row["training_index"], row["text"]) for row in indexed) == list(
        enumerate(texts)
    )


def test_handles_empty_input(spark, tmp_path):
    create_df(spark, "doc_id bigint, source string, text string", []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert curriculum_mix(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("weights", [[1.0, -1.0], [1.0, 1.0, 1.0], [1.0, None]])
def test_rejects_invalid_schedules(spark, weights):
    sizes = create_df(spark, SIZES, [(1, "a", 1), (2, "b", 1)])
    with pytest.raises(ValueError, match="every schedule"):
        curriculum.source_targets(
            sizes, create_df(spark, SCHEDULES, [("a", weights), ("b", [1.0, 1.0])])
        )
