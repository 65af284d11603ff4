"""Tests that the streaming pipeline indexes every short and logs it exactly once, whenever its responses arrive."""

import time
from collections import Counter
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.comparison import assert_same_rows, run_sql_definition, records
from tests.deliveries import IncrementalSource
from tunelift.jobs.chart_snapshot import publish_snapshot
from tunelift.jobs.collector import read_logged_video_ids
from tunelift.jobs.end_to_end import System
from tunelift.models.boosting import TreeSettings
from tunelift.records.responses import Responses
from tunelift.session import session_settings
from tunelift.sources.tables import read_table, read_tables, stream_table, table_path
from tunelift.streaming.collector import read_shorts, read_waiting


def test_handles_late_lookups_and_missing_music_across_restart(
    spark, sample_dir, tmp_path
):
    source = IncrementalSource(spark, sample_dir, tmp_path)
    streams = Responses(*map(source.stream, Responses._fields))
    publish_chart = partial(
        publish_snapshot, *read_tables(spark, sample_dir, "chart_entries", "markets")
    )
    read_history = partial(read_table, spark, sample_dir, "video_history")
    system = System(
        spark, publish_chart, read_history, source.job_dir, TreeSettings(n_trees=1)
    )
    tables = {
        name: pq.read_table(table_path(sample_dir, name)) for name in Responses._fields
    }
    is_late = pc.field("run_id").isin(
        tables["channel_responses"]["run_id"].to_pylist()[::2]
    )
    expected_ids = set(
        run_sql_definition("collect_new_shorts", sample_dir)["video_id"].to_pylist()
    )
    ids_with_recognition = set(tables["recognition_responses"]["video_id"].to_pylist())

    def get_indexed_ids() -> set[str]:
        return {
            row["video_id"] for row in system.index.read().select("video_id").collect()
        }

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for name, table in tables.items():
            source.land(
                name, table.filter(~is_late) if name == "channel_responses" else table
            )
        with system.start(streams, "1 second", patience=3600) as job:
            job.catch_up()
        assert set() < get_indexed_ids() < expected_ids & ids_with_recognition
        assert (
            not read_waiting(spark, system.collector_dir)
            .filter("state = 'awaiting_lookup'")
            .isEmpty()
        )

        with system.start(streams, "1 second", patience=8) as job:
            source.land(
                "channel_responses", tables["channel_responses"].filter(is_late)
            )
            source.land("search_responses", tables["search_responses"])
            deadline = time.monotonic() + 300
            while get_indexed_ids() != expected_ids and time.monotonic() < deadline:
                job.catch_up()

    assert expected_ids - ids_with_recognition and get_indexed_ids() == expected_ids
    assert Counter(
        row["video_id"]
        for row in records(read_logged_video_ids(spark, system.event_dir))
    ) == Counter(expected_ids)
    assert_same_rows(
        read_shorts(spark, system.collector_dir),
        run_sql_definition("collect_shorts_stream", sample_dir),
    )


def test_index_is_empty_without_shorts(spark, odd_dir, tmp_path):
    publish_chart = partial(
        publish_snapshot, *read_tables(spark, odd_dir, "chart_entries", "markets")
    )
    read_history = partial(read_table, spark, odd_dir, "video_history")
    system = System(
        spark, publish_chart, read_history, str(tmp_path), TreeSettings(n_trees=1)
    )
    streams = Responses(
        *(stream_table(spark, odd_dir, name) for name in Responses._fields)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        system.start(
            streams._replace(
                video_responses=streams.video_responses.filter("http_status = 500")
            ),
            None,
        ).wait()
    assert (
        system.index.read().isEmpty()
        and not read_waiting(spark, system.collector_dir).isEmpty()
    )
