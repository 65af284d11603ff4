"""Test table reads, line numbering and log file tailing. The malformed lines are synthetic."""

import json

import pytest

from tests.deliveries import delete_checkpoint_commit
from tunelift.records.charts import DEFAULT_MARKETS
from tunelift.session import session_settings
from tunelift.sources.files import read_numbered_lines
from tunelift.sources.growing_file import tail_file
from tunelift.sources.tables import read_table, stream_table, table_path
from tunelift.sources.topics import FolderTopic
from tunelift.streaming.relay import read_relayed, start_log_relay
from tunelift.streaming.running import start_appending


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="upload_events"):
        stream_table(spark, str(tmp_path), "upload_events")


def append_messages(spark, path: str, start: int, end: int) -> None:
    messages = spark.range(start, end, numPartitions=1).selectExpr(
        "id AS event_no", "sha2(string(id), 256) AS payload"
    )
    messages.write.mode("append").parquet(path)


def test_folder_topic_subscription_from_latest_skips_existing_messages(spark, tmp_path):
    topic = FolderTopic(table_path(tmp_path, "upload_events"))
    job_dir = str(tmp_path / "job")
    append_messages(spark, topic.path, 0, 20_000)
    messages = topic.subscribe(spark, job_dir, "latest")
    append_messages(spark, topic.path, 20_000, 20_002)
    start_appending(messages, job_dir, "seen", None).wait()
    assert sorted(
        row["event_no"] for row in spark.read.parquet(f"{job_dir}/seen").collect()
    ) == [20_000, 20_001]


def test_default_markets_match_markets_table(spark, sample_dir):
    countries = [
        row["country"] for row in read_table(spark, sample_dir, "markets").collect()
    ]
    assert sorted(DEFAULT_MARKETS) == sorted(countries)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = {
        name: [f"{name} {'x' * (i % 40)} {i}" for i in range(300)] for name in "abc"
    }
    for name in "cab":
        (tmp_path / f"{name}.txt").write_text("\n".join(lines[name]))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered = sorted(
            map(
                tuple,
                read_numbered_lines(spark, str(tmp_path))
                .select("line_no", "line")
                .collect(),
            )
        )
    assert numbered == list(enumerate(lines["a"] + lines["b"] + lines["c"], start=1))


def test_tail_file_emits_complete_lines_exactly_once_across_restarts(spark, tmp_path):
    log_file = tmp_path / "growing.log"
    job_dir = str(tmp_path / "job")

    def append_and_read(data: bytes) -> list[tuple[int, str]]:
        with log_file.open("ab") as file:
            file.write(data)
        start_appending(
            tail_file(spark, str(log_file), task_bytes=8), job_dir, "lines", None
        ).wait()
        return sorted(map(tuple, spark.read.parquet(f"{job_dir}/lines").collect()))

    expected = [(0, "1234567"), (8, ""), (9, "a line over three ranges")]
    assert append_and_read(b"1234567\n\na line over three ranges\r\nunfini") == expected
    expected += [(35, "unfinished é"), (49, "\N{REPLACEMENT CHARACTER}")]
    assert append_and_read("shed é\n".encode() + b"\xff\n") == expected
    log_file.write_bytes(b"")
    with pytest.raises(Exception, match="now shorter"):
        append_and_read(b"new\n")


def test_log_relay_tails_file_created_after_startup(spark, tmp_path):
    log_file = tmp_path / "events.ndjson"
    topic = FolderTopic(str(tmp_path / "topic"))
    with start_log_relay(
        spark, str(log_file), topic, str(tmp_path / "job"), "0 seconds"
    ) as job:
        for titles in ("cb", "a"):
            with log_file.open("a") as file:
                file.writelines(
                    json.dumps({"video_id": "v", "title": title, "host": "h"}) + "\n"
                    for title in titles
                )
            job.catch_up()
    relayed = read_relayed(spark, topic).orderBy("event_no").collect()
    assert [json.loads(row["relayed"]) for row in relayed] == [
        {"video_id": "v", "title": title} for title in "cba"
    ]


def test_log_folder_event_numbers_stay_sequential_after_crash(spark, tmp_path):
    log_dir = tmp_path / "log"
    topic = FolderTopic(str(tmp_path / "topic"))
    job_dir = tmp_path / "job"
    log_dir.mkdir()
    for name, indices in (("b.json", range(20_000)), ("a.json", range(20_000, 20_010))):
        (log_dir / name).write_text(
            "".join(f'{{"video_id": "v{i % 10_000}", "turn": {i}}}\n' for i in indices)
        )
        with session_settings(
            spark,
            {"spark.sql.files.maxPartitionBytes": str(100_000 + 7 * indices.start)},
        ):
            start_log_relay(spark, str(log_dir), topic, str(job_dir)).wait()
        if not indices.start:
            delete_checkpoint_commit(job_dir, 0)
    relayed = read_relayed(spark, topic).selectExpr(
        "event_no", "int(get_json_object(relayed, '$.turn'))"
    )
    assert sorted(map(tuple, relayed.collect())) == list(
        enumerate(range(20_010), start=1)
    )
