"""End-to-end CLI tests, from raw CSV and JSON files to the index."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql_definition, create_df, records
from tunelift.catalog import all_reports
from tunelift.cli import main
from tunelift.commands.addresses import index_at, open_topic
from tunelift.jobs.channel_names import open_name_versions
from tunelift.jobs.chart_history import open_chart_history
from tunelift.jobs.chart_snapshot import read_snapshot
from tunelift.models.metric_models import ModelStore
from tunelift.records.responses import Responses
from tunelift.sources.schemas import CHART_FIELDS, EVENT_LAYOUT
from tunelift.sources.tables import table_path
from tunelift.sources.topics import from_kafka_records, to_kafka_records
from tunelift.storage.index import open_index
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.versions import VersionedFolder, read_published_table
from tunelift.streaming.collector import read_shorts
from tunelift.streaming.milestones import open_milestones
from tunelift.streaming.relay import strip_envelope
from tunelift.streaming.retraining import open_trials
from tunelift.streaming.scoring import open_scoring_quarantine


def run(command: str, **options) -> None:
    main(
        [
            command,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", *str(value).split())
            ),
        ]
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    table = pq.read_table(table_path(data_dir, name))
    return table.sort_by(table.column_names[0]).to_pylist()


def write_json_lines(path: Path, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            json.dumps(row, default=lambda timestamp: timestamp.isoformat()) + "\n"
            for row in rows
        )
    )


@pytest.fixture(scope="module")
def site(spark, odd_dir, tmp_path_factory) -> Path:
    """Export the edge-case tables as raw files, then build a chart snapshot and train small models from them."""
    base_dir = tmp_path_factory.mktemp("site")
    for name in Responses._fields:
        write_json_lines(
            base_dir / "responses" / name / "landed.json",
            read_table_rows(odd_dir, name),
        )
    write_json_lines(
        base_dir / "history.json", read_table_rows(odd_dir, "video_history")
    )
    chart_rows = [
        [None if row[name] != row[name] else row[name] for name in CHART_FIELDS]
        for row in read_table_rows(odd_dir, "chart_entries")
    ]
    for subdir, rows in {"a": chart_rows[:500], "b/nested": chart_rows[500:]}.items():
        (base_dir / "csv" / subdir).mkdir(parents=True)
        with open(
            base_dir / "csv" / subdir / "chart.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([list(CHART_FIELDS), *rows])
    countries = " ".join(row["country"] for row in read_table_rows(odd_dir, "markets"))
    run(
        "chart",
        csv=base_dir / "csv",
        countries=countries,
        snapshot=base_dir / "snapshot",
        rejects=base_dir / "bad-lines",
    )
    run(
        "train",
        history=base_dir / "history.json",
        models=base_dir / "models",
        rejects=base_dir / "bad-rows",
        trees=2,
    )
    return base_dir


def relay_and_score(site: Path, work_dir: Path, **options) -> None:
    run(
        "relay",
        events=work_dir / "events",
        topic=work_dir / "topic",
        job=work_dir / "relay",
        every="once",
        echo="",
    )
    inputs = {
        "topic": work_dir / "topic",
        "snapshot": site / "snapshot",
        "models": site / "models",
    }
    run(
        "score",
        **inputs,
        index=work_dir / "index",
        job=work_dir / "scoring",
        every="once",
        **options,
    )


def test_failed_refresh_preserves_existing_snapshot(spark, odd_dir, site, tmp_path):
    # Simulate a download that returned an error page instead of CSV.
    (tmp_path / "chart.csv").write_text("<html>Service unavailable</html>\n")
    with pytest.raises(ValueError, match="not replaced"):
        run(
            "chart",
            csv=tmp_path,
            countries="IT",
            snapshot=site / "snapshot",
            rejects=tmp_path / "rejects",
        )
    non_float_cols = [
        name for name, sql_type in CHART_FIELDS.items() if sql_type != "float"
    ]
    expected = spark.createDataFrame(
        run_sql_definition("prepare_chart_snapshot", odd_dir).select(non_float_cols)
    ).replace("", None)
    assert_same_rows(
        read_snapshot(spark, str(site / "snapshot")).select(*non_float_cols), expected
    )


def test_training_from_json_lines_quarantines_invalid_rows(spark, odd_dir, site):
    reasons = (
        run_sql_definition("checked_history", odd_dir)
        .sort_by("line_no")["problem"]
        .to_pylist()
    )
    rejected = read_published_table(spark, str(site / "bad-rows")).select(
        "line_no", "problem"
    )
    assert dict(rejected.collect()) == {
        line_no: reason for line_no, reason in enumerate(reasons, start=1) if reason
    }


def test_individual_stages_and_full_pipeline_index_each_short_once(
    spark, odd_dir, site, tmp_path
):
    inputs = {
        "responses": site / "responses",
        "history": site / "history.json",
        "csv": site / "csv",
    }
    countries = " ".join(row["country"] for row in read_table_rows(odd_dir, "markets"))
    for _ in range(2):
        run(
            "collect",
            responses=site / "responses",
            events=tmp_path / "events",
            rejects=tmp_path / "rejects",
        )
        run(
            "run-all",
            **inputs,
            countries=countries,
            job=tmp_path / "whole",
            trees=2,
            every="once",
        )
    assert [
        VersionedFolder(spark, f"{tmp_path}/whole/{name}").version()
        for name in ("snapshot", "models")
    ] == [1, 1]
    relay_and_score(site, tmp_path)

    shorts = run_sql_definition("collect_new_shorts", odd_dir)
    events = [
        json.loads(line)
        for file in tmp_path.glob("events/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert all(list(event) == list(EVENT_LAYOUT) for event in events)
    type_by_status = {"recognized": dict, "none": bool, "error": type(None)}
    assert len(events) == shorts.num_rows
    assert {event["video_id"]: type(event["music_track"]) for event in events} == {
        row["video_id"]: type_by_status[row["music_status"]] for row in records(shorts)
    }

    index, pipeline_index = (
        open_index(spark, str(path / "index")).read()
        for path in (tmp_path, tmp_path / "whole")
    )
    actual = index.selectExpr(
        "video_id",
        "channel_id",
        "title",
        "description",
        "published_at",
        "music_track_title AS track_title",
    )
    assert_same_rows(actual, shorts.select(actual.columns))
    assert_same_rows(pipeline_index.drop("event_no"), index.drop("event_no"))


def test_failed_stage_blocks_downstream_stages(spark, odd_dir, tmp_path):
    for path in Path(odd_dir).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table.slice(0, 0) if path.stem == "video_history" else table,
            tmp_path / path.name,
        )
    with pytest.raises(ValueError, match="no usable training rows"):
        run("run-all", data=tmp_path, job=tmp_path / "whole")
    assert not (tmp_path / "whole" / "index").exists()


def test_start_latest_skips_only_events_before_first_run(spark, site, tmp_path):
    def make_event(video_id: str, title: str) -> dict:
        defaults = {
            "published_at": "2025-01-01T00:00:00Z",
            "channel_info": {"total_subscribers": 5},
        }
        return {"video_id": video_id, "title": title, "host": "shipper", **defaults}

    batches = [
        [make_event("old", "a")],
        [make_event("new", "a"), {"video_id": "bad"}],
        [make_event("new", "b")],
    ]
    for batch_id, events in enumerate(batches):
        write_json_lines(tmp_path / "events" / f"{batch_id}.json", events)
        relay_and_score(site, tmp_path, start="latest")
    assert dict(
        open_index(spark, str(tmp_path / "index"))
        .read()
        .select("video_id", "title")
        .collect()
    ) == {"new": "b"}
    quarantined = open_scoring_quarantine(spark, str(tmp_path / "scoring")).read()
    assert [row["reason"] for row in quarantined.collect()] == ["bad_published_at"]


def test_reclassifying_index_matches_rescoring_with_new_snapshot(
    spark, odd_dir, site, tmp_path
):
    write_json_lines(
        tmp_path / "topic" / "messages.json", read_table_rows(odd_dir, "upload_events")
    )
    run(
        "chart",
        csv=site / "csv",
        snapshot=tmp_path / "earlier",
        rejects=tmp_path / "rejects",
        today="2024-10-23",
    )

    def build_index(snapshot: Path, name: str) -> KeyedTable:
        inputs = {
            "topic": tmp_path / "topic",
            "snapshot": snapshot,
            "models": site / "models",
        }
        run(
            "score",
            **inputs,
            index=tmp_path / name,
            job=tmp_path / f"{name}-job",
            every="once",
        )
        return open_index(spark, str(tmp_path / name))

    write_json_lines(
        tmp_path / "plain.json",
        records(read_snapshot(spark, str(site / "snapshot")).drop("line_no")),
    )
    stale = build_index(tmp_path / "earlier", "stale")
    fresh = build_index(tmp_path / "plain.json", "fresh")
    assert not stale.read().exceptAll(fresh.read()).isEmpty()
    run("reclassify", snapshot=site / "snapshot", index=stale.path)
    run("compact", index=stale.path)
    assert_same_rows(stale.read(), fresh.read())

    run(
        "dashboard",
        index=stale.path,
        channels="ch0 ch1",
        music="1 2",
        output=tmp_path / "panels",
    )
    totals = (
        spark.read.parquet(str(tmp_path / "panels")).filter("panel = 'totals'").first()
    )
    assert (
        totals["n_uploads"]
        == fresh.read()
        .filter("channel_id IN ('ch0', 'ch1') AND music_track > 0")
        .count()
    )


def test_chart_and_channel_merges_are_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        run("merge-charts", data=odd_dir, job=tmp_path / "charts")
        run("merge-channels", data=odd_dir, job=tmp_path / "channels")
    expected = run_sql_definition("merge_chart_updates", odd_dir)
    history = open_chart_history(spark, str(tmp_path / "charts" / "history"))
    assert_same_rows(history.read().select(*expected.column_names), expected)
    versions = open_name_versions(spark, str(tmp_path / "channels"))
    assert_same_rows(
        versions.read(), run_sql_definition("channel_name_history", odd_dir)
    )


def test_watch_and_monitor_outputs_match_sql_definitions(
    spark, odd_dir, site, tmp_path
):
    run("watch", responses=site / "responses", job=tmp_path / "watch", every="once")
    assert_same_rows(
        read_shorts(spark, str(tmp_path / "watch")),
        run_sql_definition("collect_shorts_stream", odd_dir),
    )
    run(
        "monitor", table="milestones", data=odd_dir, job=tmp_path / "live", every="once"
    )
    assert_same_rows(
        open_milestones(spark, str(tmp_path / "live")).read(),
        run_sql_definition("stream_view_milestones", odd_dir),
    )


def test_backfill_after_model_rollback(spark, odd_dir, site, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(ModelStore(spark, str(site / "models")).load())
    store.publish(lambda version_dir: Path(version_dir).mkdir())
    run("rollback", models=store.path, version=1)
    run(
        "backfill",
        history=table_path(odd_dir, "video_history"),
        models=store.path,
        output=tmp_path / "scores",
    )
    scores = read_published_table(spark, str(tmp_path / "scores"))
    assert scores.count() == 3 * run_sql_definition("history_videos", odd_dir).num_rows


def test_evaluate_and_tune_print_error_metrics(spark, site, tmp_path, capsys):
    run("evaluate", history=site / "history.json", output=tmp_path / "errors", trees=1)
    run(
        "tune",
        history=site / "history.json",
        output=tmp_path / "tuned",
        depths="2",
        sizes="1 2",
    )
    assert capsys.readouterr().out.count("baseline_rmse") == 2
    assert read_published_table(spark, str(tmp_path / "errors")).count() == 3


def test_retraining_twice_on_same_data_runs_one_trial(spark, odd_dir, site, tmp_path):
    ModelStore(spark, str(tmp_path / "models")).save(
        ModelStore(spark, str(site / "models")).load()
    )
    options = {
        "models": tmp_path / "models",
        "index": tmp_path / "index",
        "every": "once",
    }
    run(
        "score",
        topic=table_path(odd_dir, "upload_events"),
        snapshot=site / "snapshot",
        job=tmp_path / "a",
        **options,
    )
    for _ in range(2):
        run("retrain", data=odd_dir, job=tmp_path / "b", trees=1, **options)
    candidates = open_trials(spark, str(tmp_path / "b")).read().collect()
    assert sorted(row["candidate"] for row in candidates) == ["challenger", "serving"]


def test_reports_are_listed_and_written(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_reports())
    run("report", name="video_durations", data=odd_dir, output=tmp_path / "lengths")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lengths")),
        run_sql_definition("video_durations", odd_dir),
    )


@pytest.mark.parametrize(
    "name", ["refresh_training_table", "quarantine_bad_events", "stream_latest_upload"]
)
def test_report_resumes_from_job_directory(spark, odd_dir, tmp_path, name):
    for attempt in ("first", "second"):
        run(
            "report",
            name=name,
            data=odd_dir,
            job=tmp_path / "job",
            output=tmp_path / attempt,
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / attempt)),
            run_sql_definition(name, odd_dir),
        )
    assert len(list((tmp_path / "job").iterdir())) == 1


def test_parses_kafka_and_elasticsearch_urls(spark):
    options = open_topic(
        "kafka://one.example:9092,two.example:9092/uploads"
    ).read_options("latest")
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("uploads", "latest")
    es_options = index_at(spark, "es://search.example/shorts").connection_options()
    assert es_options == {
        "es.nodes": "search.example",
        "es.port": "9200",
        "es.resource": "shorts",
    }


def test_messages_round_trip_through_kafka_records(spark):
    payload = '{"video_id": "v1", "title": "é🎵"}'
    sent = to_kafka_records(
        strip_envelope(
            create_df(spark, "event_no bigint, payload string", [(41, payload)])
        )
    )
    stored = sent.selectExpr(
        "binary(key) key",
        "binary(value) value",
        "headers",
        "7L AS offset",
        "now() AS timestamp",
    )
    received = from_kafka_records(stored).first()
    assert (received["event_no"], received["message_key"], received["payload"]) == (
        41,
        "v1",
        payload,
    )


def test_kafka_records_from_external_producers_are_ordered_across_partitions(spark):
    stored = create_df(
        spark,
        "millis bigint, offset bigint, value string",
        [(1, 900, "a"), (2, 3, "b"), (2, 4, "c")],
    )
    null_headers = "CAST(NULL AS array<struct<key string, value binary>>) AS headers"
    received = from_kafka_records(
        stored.selectExpr(
            "*", "'' AS key", "timestamp_millis(millis) timestamp", null_headers
        )
    )
    assert [row["payload"] for row in received.orderBy("event_no").collect()] == [
        "a",
        "b",
        "c",
    ]
