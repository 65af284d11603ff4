"""Tests that table upserts are idempotent and independent of batching and arrival order."""

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql_definition, records
from tunelift.jobs import channel_names, chart_history, reclassification, training_table
from tunelift.records.charts import (
    filter_accepted_records,
    current_titles,
    parse_chart_lines,
)
from tunelift.records.music import read_classified_uploads
from tunelift.records.readings import join_settled_readings
from tunelift.sources.schemas import CHART_FIELDS
from tunelift.sources.tables import read_table, read_tables


def test_chart_upsert_handles_out_of_order_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    chart, updates = read_tables(spark, odd_dir, "chart_entries", "chart_updates")
    history = chart_history.open_chart_history(spark, str(tmp_path / "history"))
    quarantine = chart_history.open_line_quarantine(spark, str(tmp_path / "rejected"))
    chart_history.initialize_history(history, chart)
    for hour in (18, 6, 18):
        chart_history.upsert_chart_updates(
            history, updates.filter(F.hour("delivered_at") == hour), quarantine
        )
    expected = run_sql_definition("merge_chart_updates", odd_dir)
    assert_same_rows(history.read().select(*expected.column_names), expected)
    assert set(CHART_FIELDS) <= set(history.read().columns)
    rejected_line_nos = [
        row["line_no"]
        for row in records(run_sql_definition("parse_chart_csv", odd_dir))
        if not row["is_accepted"]
    ]
    assert_same_rows(
        quarantine.read(), updates.filter(F.col("line_no").isin(rejected_line_nos))
    )


def test_late_channel_lookups_split_stored_versions(spark, odd_dir, tmp_path):
    lookups = read_table(spark, odd_dir, "channel_responses")
    channel_names.merge_lookups(lookups.filter("run_id % 3 > 0"), str(tmp_path))
    versions = channel_names.merge_lookups(
        lookups.filter("run_id % 3 < 2"), str(tmp_path)
    )
    assert_same_rows(versions, run_sql_definition("channel_name_history", odd_dir))


def test_reclassification_updates_categories_idempotently(spark, odd_dir, tmp_path):
    updates, markets = read_tables(spark, odd_dir, "chart_updates", "markets")
    titles = current_titles(
        filter_accepted_records(parse_chart_lines(updates)), markets
    )
    table = reclassification.upsert_classified_uploads(
        read_classified_uploads(spark, odd_dir), str(tmp_path)
    )
    reclassification.reclassify(table, titles)
    expected = {
        row["video_id"]: row["music_category"]
        for row in records(run_sql_definition("classify_music", odd_dir))
    }
    changes = records(run_sql_definition("reclassify_after_chart_update", odd_dir))
    expected |= {row["video_id"]: row["new_category"] for row in changes}
    assert {
        row["video_id"]: row["music_category"] for row in records(table.read())
    } == expected
    assert reclassification.reclassify(table, titles).isEmpty()


def test_training_table_merge_is_idempotent(spark, odd_dir, tmp_path):
    table = training_table.open_training_table(spark, str(tmp_path))
    training_table.start_training_table(
        table, read_table(spark, odd_dir, "video_history")
    )
    measured_uploads = join_settled_readings(
        read_classified_uploads(spark, odd_dir),
        read_table(spark, odd_dir, "video_stats"),
    )
    training_table.merge_measured_uploads(table, measured_uploads)
    after_first_merge = table.read()
    training_table.merge_measured_uploads(table, measured_uploads)
    assert_same_rows(table.read(), after_first_merge)
