"""Test reports against hand-computed results on a small synthetic dataset.

All dates are in January 2025, and January 6 is a Monday. Dates are written as "06", timestamps as
"06 10:00" and null as "-".
"""

import json
from datetime import date, datetime

import pytest

from tests.comparison import create_df, records
from tunelift.catalog import all_reports
from tunelift.sources.schemas import TABLE_SCHEMAS
from tunelift.sources.tables import table_path


def iso_timestamp(day_time: str) -> str:
    return f"2025-01-{day_time.replace(' ', 'T')}:00Z"


def at(day_time: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp(day_time))


def make_search_response(
    minute: int, *video_ids: str, status: int | None = 200
) -> tuple:
    publish_times = {
        "old": "06 09:00",
        "A": "06 10:01",
        "M": "06 10:03",
        "B": "06 10:04",
    }
    items = [
        ((video_id,), (video_id, None, iso_timestamp(publish_times[video_id])))
        for video_id in video_ids
    ]
    return minute, 1, "c", at(f"06 10:{minute:02}"), status, items


def event(
    event_no: int,
    video_id: str,
    published: str,
    *track: str,
    subscribers: int = 100,
    received: str = "",
) -> tuple:
    channel = {"channel_id": "c", "total_subscribers": subscribers}
    music = dict(zip(("title", "artist"), track)) or False
    payload = {
        "video_id": video_id,
        "published_at": iso_timestamp(published),
        "channel_info": channel,
        "music_track": music,
    }
    return event_no, None, at(received or published), json.dumps(payload)


def make_chart_entry(
    line_no: int, song_id: str, rank: int, country: str, day: str
) -> tuple:
    name, artists = {
        "s1": ("Café del Mar", "Ann, Bob"),
        "s2": ("Rain", "Bob"),
        "s3": ("Neon", "Cy"),
    }[song_id]
    return line_no, song_id, name, artists, rank, None, None, country, f"2025-01-{day}"


INPUT_TABLES = {
    "markets": [("IT", "Europe"), ("US", "America")],
    "chart_entries": [
        make_chart_entry(1, "s1", 1, "IT", "06"),
        make_chart_entry(2, "s2", 2, "IT", "06"),
        make_chart_entry(3, "s2", 1, "IT", "07"),
        make_chart_entry(4, "s1", 3, "US", "07"),
        make_chart_entry(5, "s1", 4, "US", "07"),
        make_chart_entry(6, "s1", 2, "IT", "10"),
        make_chart_entry(7, "s3", 1, "JP", "10"),
    ],
    "channel_responses": [
        (1, "c", at("06 10:00"), 200, [(("Old",), ("100", "1000"))]),
        (2, "c", at("20 10:00"), 200, [(("New",), ("90", None))]),
        (3, "c", at("21 10:00"), 500, None),
    ],
    "search_responses": [
        make_search_response(1, "old"),
        make_search_response(2, "A"),
        make_search_response(2, "A"),
        make_search_response(3, "A"),
        make_search_response(4, "B", "M"),
        make_search_response(5, status=403),
        make_search_response(6, status=None),
        make_search_response(7, status=500),
        make_search_response(8, "A"),
    ],
    "video_responses": [
        (response_id, video_id, at("06 11:00"), 200, [((duration,),)])
        for response_id, video_id, duration in [
            (1, "A", "PT2M"),
            (2, "A", "PT1M"),
            (3, "B", "PT1M1S"),
            (4, "old", "0:45"),
        ]
    ],
    "recognition_responses": [
        (
            1,
            "A",
            at("06 11:00"),
            200,
            '{"status": "error", "error": {"error_code": 901}}',
        ),
        (
            2,
            "A",
            at("06 11:00"),
            200,
            '{"status": "success", "result": {"title": 2.0}}',
        ),
        (3, "B", at("06 11:00"), 200, "<html>"),
    ],
    "upload_events": [
        event(1, "v1", "07 00:00", "Rain", "Bob"),
        event(2, "v1", "07 00:00", "Cafe\N{COMBINING ACUTE ACCENT} del Mar", "Zed"),
        event(3, "v2", "07 12:00", "cafe del mar", "Ann"),
        event(4, "v3", "10 00:00"),
    ],
    "video_stats": [
        (1, "v1", "c", at("07 12:00"), 1200, 100, 20),
        (2, "v1", "c", at("08 00:00"), 1000, 90, 10),
        (3, "v2", "c", at("08 00:00"), 50, None, 1),
    ],
    "video_history": [
        (
            1,
            "h1",
            None,
            None,
            iso_timestamp("01 00:00"),
            ("c", "Old", 100, 1000),
            0,
            9,
            1,
            2,
        ),
        (
            2,
            "h2",
            None,
            None,
            iso_timestamp("02 00:00"),
            ("c", "Old", 100, 1000),
            2,
            39,
            -1,
            5,
        ),
    ],
}

EXPECTED_RESULTS = {
    "trending_songs": """
        06|1|s1|Café del Mar|1|1|1|-; 06|2|s2|Rain|1|2|1|-; 07|1|s2|Rain|1|1|0|1; 07|2|s1|Café del Mar|1|3|0|-2;
        10|1|s1|Café del Mar|1|2|1|-
    """,
    "chart_streaks": """
        s1|IT|1|06|06|1|1|06|False; s1|IT|2|10|10|1|2|10|True; s2|IT|1|06|07|2|1|07|False;
        s1|US|1|07|07|1|3|07|True; s3|JP|1|10|10|1|1|10|True
    """,
    "viral_title_changes": """
        Café del Mar|06|entered; Café del Mar|09|left; Café del Mar|10|entered; Rain|06|entered; Rain|09|left
    """,
    "song_spread_across_countries": """
        s1|IT|Europe|06|1|0|1|1; s1|US|America|07|3|1|2|2; s2|IT|Europe|06|2|0|1|1; s3|JP|-|10|1|0|1|1
    """,
    "top_artists_by_region": """
        Europe|06|1|Bob|4|2|1; Europe|06|2|Ann|2|1|0.5; America|06|1|Ann|1|1|1; America|06|2|Bob|1|1|1
    """,
    "country_taste_similarity": "IT|US|1|0.5|1|0",
    "poll_change_detection": "2|1|06 10:02|A|-|False; 4|1|06 10:04|B|A|False; 8|1|06 10:08|A|B|True",
    "polling_outages": "5|1|c|06 10:05|06 10:07|06 10:08|3|1",
    "missed_uploads": "M|c|06 10:03|06 10:04|1",
    "detection_latency": "c|2|1|30|57|60",
    "video_durations": "A|2|PT1M|60|True; B|1|PT1M1S|61|False; old|1|0:45|-|False",
    "recognition_outcomes": "1|A|none|-|-|-|-|901|False; 2|A|recognized|2.0|-|-|-|-|True; 3|B|error|-|-|-|-|-|True",
    "collector_funnel": "06|3|2|2|1|0|1|0",
    "api_quota_usage": "c|06|8|1|801|-|1; c|20|0|1|1|-|0; c|21|0|1|1|-|0",
    "channel_name_history": "c|1|Old|06 10:00|20 10:00|1; c|2|New|20 10:00|-|1",
    "channel_growth_weekly": "c|06|1|Old|100|1000|-|-|-; c|20|1|New|90|-|2|-10|-",
    "stream_latest_upload": "c|B|B|06 10:04|4|06 10:08",
    "classify_music": "v1|Café del Mar|Zed|2; v2|cafe del mar|Ann|1; v3|-|-|0",
    "classify_music_at_publish_time": "v1|07|2|2|1; v2|07|1|0|-; v3|10|0|0|-",
    "title_match_audit": "Café del Mar|Zed|1|1|0|True",
    "near_miss_title_matches": "cafe del mar|Café del Mar|1|1",
    "channel_facts_asof": "v1|c|1|Old|100|1000|50400; v2|c|1|Old|100|1000|93600; v3|c|1|Old|100|1000|309600",
    "channel_daily_view_gains": "c|07|1|1200|v1|1200; c|08|2|50|v2|50",
    "video_growth_curve": "v1|6|600|False|True; v1|24|1000|True|True; v2|6|25|False|True",
    "track_performance": "Café del Mar|Zed|1|1|07 00:00|1|1000|1000|0.1; cafe del mar|Ann|1|1|07 12:00|1|50|50|-",
    "stream_view_milestones": "v1|1000|c|07 12:00|1200",
    "channel_daily_trend": "c|07|2|2|2|1050|525|2|1050; c|10|1|0|0|0|-|3|1050",
    "stream_channel_trend": "c|07|2|2|100|07 12:00; c|10|1|0|100|10 00:00",
    "stream_first_day_metrics": "v1|07 00:00|2|1200|100|08 00:00; v2|07 12:00|1|50|-|08 00:00; v3|10 00:00|0|-|-|-",
    "top_videos_per_channel": "c|1|h2|-|2|39|-|0.8125; c|2|h1|-|0|9|0.333333|0.1875",
    "music_category_impact": """
        views|0|1|9|9|9|1; views|2|1|39|39|39|4; likes|0|1|1|1|1|1; comments|0|1|2|2|2|1; comments|2|1|5|5|5|2
    """,
    "chart_quality_report": """
        IT|06|2|0|0|0|0|True; IT|07|1|0|0|0|0|True; IT|08|0|0|0|0|0|False; IT|09|0|0|0|0|0|False; IT|10|1|0|0|0|1|False;
        US|06|0|0|0|0|0|False; US|07|2|0|0|1|2|False; US|08|0|0|0|0|0|False; US|09|0|0|0|0|0|False;
        US|10|0|0|0|0|0|False; JP|06|0|0|0|0|0|False; JP|07|0|0|0|0|0|False; JP|08|0|0|0|0|0|False;
        JP|09|0|0|0|0|0|False; JP|10|1|0|0|0|0|True
    """,
    "training_features": """
        1|h1|-|100|2025|1|4|0|2.30259|0.693147|1.09861; 2|h2|-|100|2025|1|5|2|3.68888|-|1.79176
    """,
    "dashboard_top_terms": """
        channel_name|11|other|-|0; channel_name|12|missing|-|3;
        track_title|1|top|Café del Mar|1; track_title|2|top|cafe del mar|1;
        track_title|11|other|-|0; track_title|12|missing|-|1;
        track_artist|1|top|Ann|1; track_artist|2|top|Zed|1; track_artist|11|other|-|0; track_artist|12|missing|-|1
    """,
    "dashboard_metric_cube": ";".join(
        f"{year}|{music}|{size}|{metrics}"
        for music, metrics in [
            ("no_music", "1|1|9|1|2|9"),
            ("music_top", "1|1|39|0|5|39"),
            ("all", "2|1|48|1|7|39"),
        ]
        for year in ("2025", "all")
        for size in ("small", "all")
    ),
    "event_field_census": """
        video_id|string|4|1|True; published_at|string|4|1|True; channel_info|object|4|1|True;
        channel_info.channel_id|string|4|1|True; channel_info.total_subscribers|number|4|1|True;
        music_track|object|3|1|True; music_track|boolean|1|4|True;
        music_track.title|string|3|1|True; music_track.artist|string|3|1|True
    """,
    "parse_upload_events": """
        1|v1|-|-|07 00:00|c|-|100|-|recognized|Rain|Bob|-|-|2025|1|3|0|0|0;
        2|v1|-|-|07 00:00|c|-|100|-|recognized|Cafe\N{COMBINING ACUTE ACCENT} del Mar|Zed|-|-|2025|1|3|0|0|0;
        3|v2|-|-|07 12:00|c|-|100|-|recognized|cafe del mar|Ann|-|-|2025|1|3|12|0|0;
        4|v3|-|-|10 00:00|c|-|100|-|none|-|-|-|-|2025|1|6|0|0|0
    """,
    "collect_new_shorts": """
        A|A|-|2025-01-06T10:01:00+00:00|c|Old|100|1000|recognized|2.0|-|-|-|https://video.example/watch?v=A
    """,
    "collect_shorts_stream": "A|c|06 10:01|60|recognized|2.0",
    "unusable_responses": """
        search_responses|5|403|failed; search_responses|6|-|failed; search_responses|7|500|failed;
        channel_responses|3|500|failed; video_responses|4|200|unreadable; recognition_responses|3|200|unreadable
    """,
    "stream_monitoring_sessions": "c|06 10:01|06 10:08|8|3|1",
    "stream_trending_tracks": """
        06 06:00|1|Café del Mar|Zed|1|1; 06 06:00|2|Rain|Bob|1|1;
        06 12:00|1|Café del Mar|Zed|1|1; 06 12:00|2|Rain|Bob|1|1;
        06 18:00|1|Café del Mar|Zed|1|1; 06 18:00|2|Rain|Bob|1|1; 06 18:00|3|cafe del mar|Ann|1|1;
        07 00:00|1|Café del Mar|Zed|1|1; 07 00:00|2|Rain|Bob|1|1; 07 00:00|3|cafe del mar|Ann|1|1;
        07 06:00|1|cafe del mar|Ann|1|1; 07 12:00|1|cafe del mar|Ann|1|1
    """,
}


def spelled(value) -> str:
    formats = {datetime: "%d %H:%M", date: "%d", float: "g"}
    return "-" if value is None else format(value, formats.get(type(value), ""))


def write_input_tables(spark, tables: dict[str, list], data_dir: str) -> str:
    for name, rows in tables.items():
        create_df(spark, TABLE_SCHEMAS[name], rows).coalesce(1).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def assert_result_equals(result, expected: str) -> None:
    actual = ["|".join(map(spelled, row.values())) for row in records(result)]
    assert sorted(actual) == sorted(row.strip() for row in expected.split(";"))


@pytest.fixture(scope="module")
def world_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(
        spark, INPUT_TABLES, str(tmp_path_factory.mktemp("world"))
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_computed_result(spark, world_dir, name):
    assert_result_equals(all_reports()[name](spark, world_dir), EXPECTED_RESULTS[name])
