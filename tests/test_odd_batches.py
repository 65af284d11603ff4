"""Streaming tests for batches with nulls, duplicates or no valid rows. All messages and readings are synthetic."""

import json
import random
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import create_df, records
from tests.deliveries import IncrementalSource
from tunelift.sources.topics import FolderTopic
from tunelift.storage.keyed_table import KeyedTable
from tunelift.streaming.first_day import open_first_days, start_first_day_metrics
from tunelift.streaming.relay import read_relayed, start_log_relay, start_relay
from tunelift.streaming.trends import open_trending_tracks, start_trending_tracks

READING_SCHEMA = "reading_id bigint, video_id string, read_at timestamp, view_count bigint, like_count bigint"


def at(hours: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def event(
    video_id: str | None,
    hours: int,
    channel_id: str | None = None,
    title: str | None = None,
) -> tuple[str]:
    channel = {"channel_id": channel_id, "total_subscribers": 1}
    track = {"title": title, "artist": ""}
    body = {
        "video_id": video_id,
        "published_at": at(hours).isoformat(),
        "channel_info": channel,
        "music_track": track,
    }
    return (json.dumps(body),)


def read_sorted_rows(table: KeyedTable) -> list[tuple]:
    return sorted(tuple(row.values()) for row in records(table.read()))


def test_first_day_metrics_deduplicate_readings_within_and_across_batches(
    spark, tmp_path, monkeypatch
):
    inbox = IncrementalSource(spark, "", tmp_path)
    upsert = KeyedTable.upsert
    streams = list(map(inbox.stream, ("upload_events", "video_stats")))
    table = open_first_days(spark, inbox.job_dir)

    def run_batch(events: list[tuple], readings: list[tuple]) -> list[tuple]:
        inbox.land(
            "upload_events", create_df(spark, "payload string", events).toArrow()
        )
        inbox.land("video_stats", create_df(spark, READING_SCHEMA, readings).toArrow())
        start_first_day_metrics(*streams, inbox.job_dir).wait()
        return read_sorted_rows(table)

    def fail_on_metrics_upsert(target, df, batch_id):
        if target.path == table.path:
            raise OSError("cut off")
        upsert(target, df, batch_id)

    valid = [
        (1, "a", at(1), 5, None),
        (None, "a", at(24), 7, None),
        (2, "b", at(31), 9, 1),
    ]
    invalid = [
        (3, None, at(1), 8, 8),
        (4, "a", None, 8, 8),
        (5, "a", at(2), None, 8),
        (6, "a", at(25), 8, 8),
    ]
    video_a = ("a", at(0), 2, 7, None, at(24))
    assert run_batch(
        [event("a", 0), event("a", 0), event(None, 0), (None,)], valid * 2 + invalid
    ) == [video_a]

    with monkeypatch.context() as patch, pytest.raises(Exception, match="cut off"):
        patch.setattr(KeyedTable, "upsert", fail_on_metrics_upsert)
        run_batch(
            [event("b", 30), event("c", 30)], [*valid, (7, "b", at(32), 10, None)]
        )
    video_c = ("c", at(30), 0, None, None, None)
    assert run_batch([], []) == [video_a, ("b", at(30), 2, 10, 1, at(32)), video_c]
    assert run_batch([], [(7, "b", at(32), 3, 2)]) == [
        video_a,
        ("b", at(30), 2, 9, 2, at(32)),
        video_c,
    ]


def test_trending_tracks_count_distinct_videos_and_channels_per_window(
    spark, tmp_path, as_if_large
):
    def compute_top_two(uploads: list[tuple]) -> Iterator[tuple]:
        for start in {
            hours - hours % 6 - offset
            for _, hours, _, _ in uploads
            for offset in range(0, 24, 6)
        }:
            videos, channels = defaultdict(set), defaultdict(set)
            for video_id, hours, channel_id, title in uploads:
                if start <= hours < start + 24 and None not in (video_id, title):
                    videos[title].add(video_id)
                    channels[title].add(channel_id)
            for rank, title in enumerate(
                sorted(videos, key=lambda title: (-len(videos[title]), title))[:2], 1
            ):
                yield at(start), rank, title, "", len(videos[title]), len(
                    channels[title] - {None}
                )

    # Ten days each around the Unix epoch and a DST transition in the session time zone. Video and channel IDs overlap.
    rng = random.Random(0)
    ids = [None, "a", "b", "c", "d"]
    hour_offsets = [*range(-482_256, -482_016), *range(1500, 1740)]
    uploads = [
        tuple(map(rng.choice, (ids, hour_offsets, ids, [None, "", "x", "y"])))
        for _ in range(300)
    ]
    late_uploads = [uploads[0], ("e", 1613, None, "y"), ("a", 1656, "e", "x")]
    inbox = IncrementalSource(spark, "", tmp_path)
    delivered = []
    messages = inbox.stream("upload_events")
    for batch in (uploads * 2, [], late_uploads):
        delivered += batch
        inbox.land(
            "upload_events",
            create_df(
                spark, "payload string", [event(*upload) for upload in batch]
            ).toArrow(),
        )
        start_trending_tracks(messages, inbox.job_dir, n=2).wait()
        assert read_sorted_rows(open_trending_tracks(spark, inbox.job_dir)) == sorted(
            compute_top_two(delivered)
        )


@pytest.mark.parametrize("is_folder", [True, False])
def test_relay_forwards_or_rejects_every_message(spark, tmp_path, is_folder):
    inbox = IncrementalSource(spark, "", tmp_path)
    topic = FolderTopic(str(tmp_path / "topic"))
    messages = inbox.stream("upload_events")
    rejected_dir = Path(inbox.job_dir, "rejected")

    def run_batch(rows: list[tuple]) -> list[tuple]:
        inbox.land(
            "upload_events",
            create_df(spark, "event_no bigint, payload string", rows).toArrow(),
        )
        start_relay(
            messages,
            topic if is_folder else SimpleNamespace(send=topic.send),
            inbox.job_dir,
        ).wait()
        return sorted(map(tuple, read_relayed(spark, topic).collect()))

    relayed = [(1, None, "video_id", 1, '{"video_id":null}')] * 2
    assert run_batch([]) == []
    assert (
        run_batch([(1, '{"video_id":null,"host":"h"}')] * 2) == relayed
        and not rejected_dir.exists()
    )
    invalid = [(2, None), (3, ""), (3, "[]"), (4, "{")]
    assert run_batch(invalid) == relayed
    assert (
        sorted(
            map(
                tuple,
                spark.read.parquet(str(rejected_dir))
                .select("event_no", "payload")
                .collect(),
            )
        )
        == invalid
    )


def test_rejected_lines_consume_event_numbers_but_empty_files_do_not(spark, tmp_path):
    log_dir = tmp_path / "log"
    topic = FolderTopic(str(tmp_path / "topic"))
    log_dir.mkdir()
    for file_no, text in enumerate(["", "{\n\n", "{}\n"]):
        (log_dir / f"{file_no}.json").write_text(text)
        start_log_relay(spark, str(log_dir), topic, str(tmp_path / "job")).wait()
    assert [row["event_no"] for row in read_relayed(spark, topic).collect()] == [3]
