"""Test keyed tables, versioned outputs and the workspace."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import create_df
from tunelift.storage import folders
from tunelift.storage.batches import append_idempotently
from tunelift.storage.index import SearchIndex
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.versions import (
    CommitLog,
    VersionedFolder,
    publish_table,
    read_published_table,
)
from tunelift.storage.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    IntermediateTables,
    materialized,
    shared_folder,
)
from tunelift.streaming.running import start_batches

CHANGE_SCHEMA = "key string, value int, _deleted boolean"


def read_as_dict(table: KeyedTable) -> dict:
    rows = table.read().collect()
    assert len(rows) == len({row["key"] for row in rows})
    return {row["key"]: row["value"] for row in rows}


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    for step in range(9):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *"abcdefg"], 4)
        ]
        table.upsert(create_df(spark, CHANGE_SCHEMA, changes))
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert read_as_dict(table) == {
            key: value for key, value in expected.items() if value is not None
        }
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    before_compaction = read_as_dict(table)
    table.compact()
    assert read_as_dict(table) == before_compaction
    assert len(list(tmp_path.glob("part-*"))) == len(table.unused_folders()) + 1


def test_upsert_ignores_stale_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by=["value"])
    table.upsert(create_df(spark, CHANGE_SCHEMA, [("a", 5, False), ("b", 5, False)]))
    previous_snapshot = table.read()
    table.upsert(create_df(spark, CHANGE_SCHEMA, [("a", 4, False), ("b", 6, False)]))
    assert read_as_dict(table) == {"a": 5, "b": 6}
    assert dict(previous_snapshot.collect()) == {"a": 5, "b": 5}


def test_replayed_batch_and_failed_write_leave_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_df(spark, CHANGE_SCHEMA, [("a", 1, False)]), batch_id=0)
    table.compact()
    table.upsert(create_df(spark, CHANGE_SCHEMA, [("a", 2, False)]), batch_id=0)
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(
            spark.range(1).selectExpr(
                "'a' AS key", "int(raise_error('disk on fire')) AS value"
            ),
            batch_id=1,
        )
    assert read_as_dict(table) == {"a": 1}


def test_first_batch_of_new_stream_is_not_treated_as_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    for key in "ab":
        create_df(spark, CHANGE_SCHEMA, [(key, 1, False)]).write.parquet(
            str(tmp_path / key)
        )
        changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(str(tmp_path / key))
        start_batches(
            changes, table.upsert, str(tmp_path / f"job-{key}"), interval=None
        ).wait()
    assert read_as_dict(table) == {"a": 1, "b": 1}


def test_commit_log_finds_latest_commit_and_rejects_conflicting_write(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for commit_no in range(1, 20):
        assert log.last_number() == commit_no - 1
        log.write(commit_no, {"n": commit_no})
    with pytest.raises(FileExistsError):
        log.write(19, {})
    assert log.read() == {"n": 19}


def test_published_tables_are_replaced_and_can_be_restored(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published_table(spark, str(tmp_path))
    publish_table(spark.range(3), str(tmp_path))
    publish_table(spark.range(5), str(tmp_path))
    assert read_published_table(spark, str(tmp_path)).count() == 5
    assert VersionedFolder(spark, str(tmp_path)).restore(1) == 3
    assert read_published_table(spark, str(tmp_path)).count() == 3


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_CONFIG_KEY)
    assert all(shared_dir in file for file in materialized(spark.range(3)).inputFiles())
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_config_is_required_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        shared_folder(cluster)


def test_search_index_skips_stale_events_without_conflict(spark):
    options = SearchIndex(spark, "shorts", "search.example").write_options(
        ["video_id", "event_no"]
    )
    assert options["es.resource"] == "shorts"
    assert (options["es.mapping.id"], options["es.write.operation"]) == (
        "video_id",
        "upsert",
    )
    assert (
        "if (params.event_no < ctx._source.event_no) { ctx.op = 'noop'; }"
        in options["es.update.script.inline"]
    )
    assert options["es.update.script.params"] == "video_id:video_id,event_no:event_no"


def test_intermediate_tables_retain_only_latest_writes(spark):
    with IntermediateTables(keep=1) as tables:
        (first_file,) = tables.write(spark.range(3).coalesce(1)).inputFiles()
        (second_file,) = tables.write(spark.read.parquet(first_file)).inputFiles()
        assert (
            not folders.exists(spark, first_file)
            and spark.read.parquet(second_file).count() == 3
        )
    assert not folders.exists(spark, second_file)


def test_append_is_idempotent_after_interrupted_file_move(spark, tmp_path):
    append_idempotently(spark.range(6, numPartitions=3), str(tmp_path), batch_id=0)
    (staging_dir,) = (path.parent for path in tmp_path.glob("_batches/*/_SUCCESS"))
    part_file = next(tmp_path.glob("part-*"))
    part_file.rename(staging_dir / part_file.name)
    for batch_id, df in enumerate([spark.range(6), spark.range(6, 8)]):
        append_idempotently(df, str(tmp_path), batch_id)
    assert sorted(
        row["id"] for row in spark.read.parquet(str(tmp_path)).collect()
    ) == list(range(8))
