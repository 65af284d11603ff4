"""Test that each streaming job matches an uninterrupted run despite late data, restarts and a replayed batch."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pytest

from tests.comparison import assert_same_rows, run_sql_definition, records
from tests.deliveries import NUM_BATCHES, IncrementalSource
from tunelift.records.charts import current_titles
from tunelift.records.responses import Responses
from tunelift.session import session_settings
from tunelift.sources.tables import read_tables
from tunelift.sources.topics import FolderTopic
from tunelift.storage.versions import read_published_table
from tunelift.storage.workspace import OUTPUT_FOLDER_CONFIG_KEY
from tunelift.streaming import (
    collector,
    dedup,
    fresh_chart,
    quarantine,
    relay,
    sessions,
    trends,
    upload_index,
)
from tunelift.streaming.first_day import open_first_days, start_first_day_metrics
from tunelift.streaming.milestones import open_milestones, start_milestones

KEYED_JOBS = {
    "stream_latest_upload": (
        collector.start_latest_uploads,
        collector.open_latest_uploads,
        "search_responses",
    ),
    "stream_trending_tracks": (
        trends.start_trending_tracks,
        trends.open_trending_tracks,
        "upload_events",
    ),
    "stream_view_milestones": (start_milestones, open_milestones, "video_stats"),
    "stream_first_day_metrics": (
        start_first_day_metrics,
        open_first_days,
        "upload_events",
        "video_stats",
    ),
}


@pytest.fixture
def inbox(spark, odd_dir, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield IncrementalSource(spark, odd_dir, tmp_path)


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_keyed_tables_match_sql_definitions(spark, odd_dir, inbox, name):
    start_job, open_table, *inputs = KEYED_JOBS[name]
    inbox.run_with_restarts(start_job, *map(inbox.stream, inputs))
    assert_same_rows(
        open_table(spark, inbox.job_dir).read(), run_sql_definition(name, odd_dir)
    )


def test_channel_trend_does_not_double_count_videos(spark, odd_dir, inbox):
    inbox.run_with_restarts(trends.start_channel_trend, inbox.stream("upload_events"))
    assert_same_rows(
        trends.read_channel_days(spark, inbox.job_dir),
        run_sql_definition("stream_channel_trend", odd_dir),
    )


def test_collector_retains_videos_with_pending_responses(spark, odd_dir, inbox):
    inbox.run_with_restarts(
        collector.start_collector, Responses(*map(inbox.stream, Responses._fields))
    )
    assert_same_rows(
        collector.read_shorts(spark, inbox.job_dir),
        run_sql_definition("collect_shorts_stream", odd_dir),
    )
    assert_same_rows(
        collector.read_waiting(spark, inbox.job_dir),
        run_sql_definition("waiting_videos", odd_dir),
    )


def test_sessionization_merges_late_polls(spark, odd_dir, inbox):
    inbox.run_with_restarts(sessions.start_sessions, inbox.stream("search_responses"))
    assert_same_rows(
        sessions.read_sessions(spark, inbox.job_dir),
        run_sql_definition("stream_monitoring_sessions", odd_dir),
    )


def test_upload_index_does_not_double_count_events(spark, odd_dir, inbox):
    titles = current_titles(*read_tables(spark, odd_dir, "chart_entries", "markets"))
    inbox.run_with_restarts(
        upload_index.start_upload_index, inbox.stream("upload_events"), titles
    )
    index = upload_index.open_upload_index(spark, inbox.job_dir)
    assert_same_rows(
        index.read(), run_sql_definition("resume_index_after_stop", odd_dir)
    )


def test_upload_index_resumes_multi_file_table_in_place(spark, odd_dir, inbox):
    for name in ("upload_events", "chart_entries", "markets"):
        inbox.stream(name)
    for batch_id in range(NUM_BATCHES):
        inbox.deliver(batch_id)
    with session_settings(spark, {OUTPUT_FOLDER_CONFIG_KEY: inbox.job_dir}):
        for _ in range(2):
            index = upload_index.resume_index_after_stop(spark, str(inbox.data_dir))
            assert_same_rows(
                index, run_sql_definition("resume_index_after_stop", odd_dir)
            )
    state_dir = Path(inbox.job_dir, "upload-index")
    assert sorted(path.name for path in state_dir.iterdir()) == ["checkpoint", "index"]
    assert len(list(state_dir.glob("checkpoint/commits/[0-9]"))) == NUM_BATCHES


def test_every_message_is_either_valid_or_quarantined(spark, odd_dir, inbox):
    inbox.run_with_restarts(quarantine.start_screening, inbox.stream("upload_events"))
    assert_same_rows(
        spark.read.parquet(f"{inbox.job_dir}/quarantine"),
        run_sql_definition("quarantine_bad_events", odd_dir),
    )
    valid_df = spark.read.parquet(f"{inbox.job_dir}/valid").select(
        "event_no", "video_id", "total_subscribers"
    )
    assert_same_rows(
        valid_df, run_sql_definition("valid_events", odd_dir).select(valid_df.columns)
    )


def test_dedup_emits_each_video_once_from_its_earliest_batch(spark, odd_dir, inbox):
    inbox.run_with_restarts(dedup.start_upload_dedup, inbox.stream("upload_events"))
    deduplicated = spark.read.parquet(f"{inbox.job_dir}/uploads").toArrow()
    events = run_sql_definition("valid_events", odd_dir).select(
        deduplicated.column_names
    )
    assert_same_rows(
        deduplicated, events.filter(pc.field("event_no").isin(deduplicated["event_no"]))
    )
    batch_by_event = {
        row["event_no"]: i
        for i in range(NUM_BATCHES)
        for row in records(inbox.piece("upload_events", i))
    }
    arrivals = sorted(
        ((row["video_id"], batch_by_event[row["event_no"]]) for row in records(events)),
        reverse=True,
    )
    emitted = [
        (row["video_id"], batch_by_event[row["event_no"]])
        for row in records(deduplicated)
    ]
    assert sorted(emitted) == sorted(dict(arrivals).items())


def test_relay_strips_only_envelope_fields(spark, odd_dir, inbox, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    inbox.run_with_restarts(relay.start_relay, inbox.stream("upload_events"), topic)
    messages = records(run_sql_definition("decoded_messages", odd_dir))
    parsed_messages = {row["event_no"]: row for row in messages if row["event"]}
    relayed = records(relay.read_relayed(spark, topic))
    assert sorted(row["event_no"] for row in relayed) == sorted(parsed_messages)
    for row in relayed:
        payload = json.loads(parsed_messages[row["event_no"]]["payload"])
        expected = {
            key: value
            for key, value in payload.items()
            if key not in relay.ENVELOPE_KEYS
        }
        assert json.dumps(json.loads(row["relayed"]), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
        assert (row["kept_keys"], row["n_dropped"]) == (
            ",".join(sorted(expected)),
            len(payload) - len(expected),
        )
        assert row["video_id"] == parsed_messages[row["event_no"]]["video_id"]
    assert spark.read.parquet(f"{inbox.job_dir}/rejected").count() == len(
        messages
    ) - len(parsed_messages)


def test_frequent_artists(spark, odd_dir, inbox):
    inbox.run_with_restarts(
        trends.start_frequent_artists, inbox.stream("upload_events")
    )
    counts = Counter(
        row["nfc_artist"]
        for row in records(run_sql_definition("valid_events", odd_dir))
        if row["has_track"]
    )
    actual = records(read_published_table(spark, f"{inbox.job_dir}/artists"))
    assert {row["artist"] for row in actual} >= {
        artist for artist, n in counts.items() if n >= counts.total() / 100
    }
    assert all(
        (row["approx_count"], row["n_events"])
        == (counts[row["artist"]], counts.total())
        for row in actual
    )


def test_classification_with_partial_and_late_chart_updates_matches_batch_result(
    spark, odd_dir, inbox
):
    streams = map(inbox.stream, ("upload_events", "chart_updates"))
    static_tables = read_tables(spark, odd_dir, "chart_entries", "markets")
    inbox.run_with_restarts(fresh_chart.start_classifying, *streams, *static_tables)
    classified = fresh_chart.read_classified_events(spark, inbox.job_dir)
    assert_same_rows(
        classified, run_sql_definition("stream_classify_with_fresh_chart", odd_dir)
    )
