"""Test the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.comparison import create_df
from tunelift.plans.music.classification import classify_music
from tunelift.records.charts import chart_snapshot
from tunelift.records.events import valid_events
from tunelift.records.history import history_videos
from tunelift.records.responses import sighted_videos, sightings
from tunelift.sources.tables import read_table
from tunelift.storage.keyed_table import KeyedTable

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scan_detail(df: DataFrame, name: str) -> str:
    (detail,) = re.findall(rf"^{name}: (.*)$", get_query_plan(df), re.MULTILINE)
    return detail


def test_chart_snapshot_pushes_down_filters(spark, odd_dir):
    snapshot = chart_snapshot(
        read_table(spark, odd_dir, "chart_entries"), ["IT", "US"], date(2024, 11, 1)
    )
    pushed_filters = get_scan_detail(snapshot, "PushedFilters")
    assert (
        "In(snapshot_date, [2024-10-31,2024-11-01])" in pushed_filters
        and "In(country, [IT,US])" in pushed_filters
    )


def test_poll_scans_prune_text_columns_and_push_down_status_filter(spark, odd_dir):
    polls = read_table(spark, odd_dir, "search_responses")
    for df in (sighted_videos(polls), sightings(polls).select("run_id", "video_id")):
        assert not re.search("title|description", get_scan_detail(df, "ReadSchema"))
        assert "http_status" in get_scan_detail(df, "PushedFilters")


def test_history_videos_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, odd_dir
):
    views = history_videos(read_table(spark, odd_dir, "video_history")).select(
        "video_id", "views"
    )
    assert not re.search(
        "title|description|channel_name|nlikes", get_scan_detail(views, "ReadSchema")
    )
    assert "row_number(), 1, Partial" in get_query_plan(views)
    assert get_query_plan(views).count("hashpartitioning") == 1


def test_payloads_and_timestamps_are_parsed_once_without_shuffle(spark, odd_dir):
    plan = get_query_plan(valid_events(read_table(spark, odd_dir, "upload_events")))
    assert (
        plan.count("from_json("),
        plan.count("as timestamp)"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_classification_avoids_python_udfs_forced_broadcasts_and_cross_joins(
    spark, odd_dir
):
    assert not re.search(
        "Python|Broadcast|Cartesian", get_query_plan(classify_music(spark, odd_dir))
    )


def test_keyed_table_pushes_down_key_filters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["day", "name"])
    for day in (1, 2):
        table.upsert(create_df(spark, "day int, name string", [(day, "a")]))
    assert "GreaterThan(day,1)" in get_scan_detail(
        table.read().filter("day > 1"), "PushedFilters"
    )
    table.compact()
    assert "Exchange" not in get_query_plan(table.read())
