"""Test that each delivered chart file is parsed using its own header. Songs and malformed files are synthetic."""

import csv
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql_definition, create_df, records
from tunelift.cli import main
from tunelift.jobs.chart_refresh import refresh_chart_by_header
from tunelift.jobs.chart_snapshot import read_snapshot
from tunelift.records.charts import parse_chart_headers, parse_by_header
from tunelift.sources.schemas import CHART_FIELDS
from tunelift.sources.tables import read_table, table_path
from tunelift.storage.versions import read_published_table

COUNT_COLUMNS = [
    "is_accepted",
    "n_records",
    "n_rejected",
    "n_songs",
    "n_entered",
    "n_left",
]


def deliver(
    landing_dir: Path,
    day: int,
    header: list[str],
    songs: list[tuple],
    trailing_text: str = "",
) -> None:
    """Write a chart CSV from (song ID, chart day, rank) tuples and set its mtime to the given day in January."""
    landing_dir.mkdir(exist_ok=True)
    with open(path := landing_dir / f"{100 - day}.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        file.write("\n")
        writer.writeheader()
        for song_id, chart_day, rank in songs:
            entry = {
                "country": "IT",
                "snapshot_date": f"2025-01-{chart_day}",
                "daily_rank": rank,
            }
            writer.writerow(
                {"spotify_id": song_id, "name": f'"{song_id}", sent on {day}', **entry}
            )
        csv.writer(file, quoting=csv.QUOTE_ALL).writerow(header)
        file.write(trailing_text)
    os.utime(path, (0, datetime(2025, 1, day, 22, tzinfo=UTC).timestamp()))


def test_refresh_accepts_reordered_columns_and_rejects_invalid_headers(spark, tmp_path):
    schema = "line_no bigint, spotify_id string, name string, country string, snapshot_date string"
    initial_rows = [
        (1, "old", "old", "IT", "2025-01-13"),
        (2, "a", "downloaded", "IT", "2025-01-14"),
    ]
    create_df(spark, schema, initial_rows).write.parquet(
        table_path(tmp_path, "chart_entries")
    )
    create_df(spark, "country string", [("IT",)]).write.parquet(
        table_path(tmp_path, "markets")
    )
    fields = list(CHART_FIELDS)
    landing_dir = tmp_path / "csv"
    deliver(landing_dir, 14, [*fields, "name"], [("x", 14, 1)])
    songs = [("a", 15, 1), ("b", 15, 2), ("", 15, 3), ("c", 15, "one")]
    deliver(landing_dir, 15, ["extra", *fields[::-1]], songs, '"cut\n1,2\n')
    deliver(
        landing_dir,
        16,
        ["Tempo" if name == "tempo" else name for name in fields],
        [("y", 16, 1), ("z", 16, 2)],
    )
    path_args = (f"--{name}={tmp_path / name}" for name in ("csv", "snapshot", "job"))
    command = ["refresh-chart", f"--data={tmp_path}", *path_args]

    def read_snapshot_titles() -> dict:
        return dict(
            read_snapshot(spark, f"{tmp_path}/snapshot")
            .select("spotify_id", "name")
            .collect()
        )

    with pytest.raises(ValueError, match=r"84\.csv .*missing columns: tempo"):
        main(command)
    assert read_snapshot_titles() == {
        "a": "downloaded",
        "b": '"b", sent on 15',
        None: '"", sent on 15',
    }
    deliver(landing_dir, 17, fields, [("b", 16, 1), ("d", 17, 1)])
    main(command)
    assert read_snapshot_titles() == {"b": '"b", sent on 17', "d": '"d", sent on 17'}

    refreshes = read_published_table(spark, f"{tmp_path}/job/refreshes").orderBy(
        "delivered_at"
    )
    assert list(map(tuple, refreshes.select("problem", *COUNT_COLUMNS).collect())) == [
        ("repeated columns: name", False, 1, 1, 2, 0, 0),
        (None, True, 6, 3, 3, 2, 1),
        ("missing columns: tempo", False, 2, 2, 3, 0, 0),
        (None, True, 2, 0, 2, 1, 2),
    ]
    rejected = [
        row["csv_line"]
        for row in records(
            read_published_table(spark, f"{tmp_path}/job/rejected-lines")
        )
    ]
    assert len(rejected) == 6 and '"cut' in rejected


def test_parsing_with_standard_header_matches_sql_definition(
    spark, odd_dir, as_if_large
):
    expected = run_sql_definition("parse_chart_csv", odd_dir)
    lines = read_table(spark, odd_dir, "chart_updates").withColumn(
        "file_path", F.lit("file")
    )
    headers = parse_chart_headers(
        lines.withColumn("csv_line", F.lit(",".join(CHART_FIELDS)))
    )
    parsed = parse_by_header(lines.filter("csv_line != 'spotify_id'"), headers)
    assert_same_rows(parsed.select(*expected.column_names), expected)


def test_refresh_counts_match_sequential_replay_of_sample_deliveries(spark, sample_dir):
    delivery_times = {
        row["line_no"]: row["delivered_at"]
        for row in records(read_table(spark, sample_dir, "chart_updates"))
    }
    markets = {
        row["country"] for row in records(read_table(spark, sample_dir, "markets"))
    }
    entries = records(read_table(spark, sample_dir, "chart_entries"))
    parsed = records(run_sql_definition("parse_chart_csv", sample_dir))
    songs = set(
        run_sql_definition("prepare_chart_snapshot", sample_dir)[
            "spotify_id"
        ].to_pylist()
    )
    expected = []
    for timestamp in sorted(set(delivery_times.values())):
        entries += (
            lines := [
                row for row in parsed if delivery_times[row["line_no"]] == timestamp
            ]
        )
        days = [f"{timestamp:%Y-%m}-{timestamp.day - offset}" for offset in (0, 1)]
        previous = songs
        songs = {
            row["spotify_id"]
            for row in entries
            if row["snapshot_date"] in days and row["country"] in markets
        }
        n_rejected = sum(not row["is_accepted"] for row in lines)
        expected.append(
            (
                timestamp,
                True,
                len(lines),
                n_rejected,
                len(songs),
                len(songs - previous),
                len(previous - songs),
            )
        )
    actual = records(refresh_chart_by_header(spark, sample_dir).orderBy("delivered_at"))
    assert list(actual[0]) == ["delivered_at", *COUNT_COLUMNS]
    assert [tuple(row.values()) for row in actual] == expected
