"""Test that a streaming table's state and rereads scale with the batch size rather than the full history."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql_definition, records
from tests.deliveries import IncrementalSource
from tunelift.sources.tables import stream_table, table_path
from tunelift.sources.topics import FolderTopic
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.versions import read_published_table
from tunelift.streaming import scoring
from tunelift.streaming.first_day import start_first_day_metrics
from tunelift.streaming.relay import start_relay
from tunelift.streaming.running import start_batches
from tunelift.streaming.sessions import start_sessions
from tunelift.streaming.touched import build_date_filter
from tunelift.streaming.trends import (
    start_channel_trend,
    start_frequent_artists,
    start_trending_tracks,
)


@pytest.mark.parametrize(
    ("start", "names"),
    [
        (start_channel_trend, ["upload_events"]),
        (start_trending_tracks, ["upload_events"]),
        (start_sessions, ["search_responses"]),
        (start_first_day_metrics, ["upload_events", "video_stats"]),
    ],
)
def test_batch_with_late_and_new_data_rereads_few_rows(
    spark, sample_dir, tmp_path, monkeypatch, start, names
):
    source = IncrementalSource(spark, sample_dir, tmp_path)
    streams = list(map(source.stream, names))
    tables = [pq.read_table(table_path(sample_dir, name)) for name in names]
    for name, table in zip(names, tables):
        source.land(name, table)
    (job := start(*streams, source.job_dir)).wait()
    assert not any(query.lastProgress["stateOperators"] for query in job.queries)

    events_with_track = run_sql_definition("valid_events", sample_dir).filter(
        pc.field("has_track")
    )["event_no"]
    for name, table in zip(names, tables):
        table = (
            table.filter(pc.field("event_no").isin(events_with_track))
            if name == "upload_events"
            else table
        )
        source.land(
            name, table.sort_by(table.column_names[0]).take([0, table.num_rows - 1])
        )
    reread_counts = []

    def make_read_spy(original_read):
        return lambda *args: reread_counts.append(
            original_read(*args).count()
        ) or original_read(*args)

    for method in ("read", "read_with"):
        monkeypatch.setattr(
            KeyedTable, method, make_read_spy(getattr(KeyedTable, method))
        )
    start(*streams, source.job_dir).wait()
    assert 0 < sum(reread_counts) <= sum(table.num_rows for table in tables) / 25


def test_first_day_aggregation_scans_only_readings_from_earlier_batches(
    spark, sample_dir, tmp_path, monkeypatch
):
    source = IncrementalSource(spark, sample_dir, tmp_path)
    original_upsert = KeyedTable.upsert
    scanned_parts = {}

    def record_input_files(table, df, batch_id):
        scanned_parts[Path(table.path).name] = {
            Path(file).parent.name for file in df.inputFiles()
        }
        original_upsert(table, df, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", record_input_files)
    streams = list(map(source.stream, ("upload_events", "video_stats")))
    for batch_index in range(2):
        existing_parts = {
            part.name for part in Path(source.job_dir).glob("readings/part-*")
        }
        source.deliver(batch_index)
        start_first_day_metrics(*streams, source.job_dir).wait()
        assert scanned_parts.pop("first-days") == existing_parts


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_track_uses_are_not_shuffled_once_per_window(
    spark, sample_dir, tmp_path, monkeypatch, as_if_large
):
    original_upsert = KeyedTable.upsert
    n_rows = {}
    n_shuffled = {}

    def record_shuffle_counts(table, df, batch_id):
        name = Path(table.path).name
        n_rows[name] = len(df.collect())
        n_shuffled[name] = count_shuffled_rows(
            df._jdf.queryExecution().executedPlan().executedPlan()
        )
        original_upsert(table, df, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", record_shuffle_counts)
    start_trending_tracks(
        stream_table(spark, sample_dir, "upload_events"), str(tmp_path), n=1
    ).wait()
    # Shuffling each use's video and channel just once for each of its four windows would write eight rows per use.
    assert 0 < n_shuffled["leaders"] < 8 * n_rows["uses"]


def test_relay_scans_batch_once_per_output(spark, tmp_path):
    source = IncrementalSource(spark, "", tmp_path)
    topic = FolderTopic(str(tmp_path / "topic"))
    messages = source.stream("upload_events")
    # The truncated message is synthetic test data.
    for payloads, n_outputs in ((["{}"], 1), (["{}", "{"], 2)):
        source.land("upload_events", pa.table({"payload": payloads}))
        (job := start_relay(messages, topic, source.job_dir)).wait()
        assert (
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    job.queries[0].runId
                )
            )
            == n_outputs
        )


def test_scoring_decodes_single_file_across_multiple_tasks(
    spark, tmp_path, monkeypatch, as_if_large
):
    rows_per_task = []

    def count_rows(decoded, _):
        rows_per_task.extend(
            row["count"]
            for row in decoded.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(
        scoring,
        "start_batches",
        lambda decoded, _, *args: start_batches(decoded, count_rows, *args),
    )
    source = IncrementalSource(spark, "", tmp_path)
    messages = source.stream("upload_events")
    source.land(
        "upload_events", pa.table({"event_no": range(800), "payload": ["{}"] * 800})
    )
    scoring.start_scoring(
        messages, snapshot_dir="", models=None, index=None, job_dir=source.job_dir
    ).wait()
    assert sum(rows_per_task) == 800 and max(rows_per_task) <= 200


def test_date_filter_covers_target_days_and_skips_long_gaps(spark):
    days = spark.range(-5, 3000).selectExpr(
        "id", "timestamp_seconds(id * 86400 + 86399) AS moment"
    )
    for target_days, max_days in (
        ([-2, 0, 2000], 8),
        ([*range(0, 400, 5), 2000], 400),
        ([], 0),
    ):
        date_filter = build_date_filter(
            "moment",
            days.filter(days["id"].isin(target_days)),
            "moment",
            before=1,
            after=1,
        )
        matched_days = {row["id"] for row in days.filter(date_filter).collect()}
        assert {
            day + offset for day in target_days for offset in (-1, 0, 1)
        } <= matched_days and len(matched_days) <= max_days


def test_finds_frequent_artists_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    artists = [f"star {i % 5}" if i % 7 < 3 else f"unknown {i}" for i in range(20_000)]
    base_event = {
        "video_id": "v",
        "published_at": "2025-01-01T00:00:00Z",
        "channel_info": {"total_subscribers": 1},
    }
    payloads = [
        json.dumps(base_event | {"music_track": {"title": "t", "artist": artist}})
        for artist in artists
    ]
    source = IncrementalSource(spark, "", tmp_path)
    messages = source.stream("upload_events")
    for batch in (payloads[:10_000], payloads[10_000:]):
        source.land("upload_events", pa.table({"payload": batch}))
        start_frequent_artists(messages, source.job_dir, share=0.05).wait()
    published = records(read_published_table(spark, f"{source.job_dir}/artists"))
    actual = {row["artist"]: row["approx_count"] for row in published}
    assert actual == pytest.approx(
        dict(Counter(artists).most_common(5)), abs=20_000 * 0.05 / 20
    )
