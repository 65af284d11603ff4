"""Test the statistical reports on a second synthetic dataset, with results that are easy to verify by hand.

The dataset has two weeks of charts and six historical videos. Dates and nulls use the notation from ``test_by_hand``.
"""

import math
from itertools import product

import pytest

from tests.test_by_hand import (
    assert_result_equals,
    at,
    event,
    write_input_tables,
    iso_timestamp,
)
from tunelift.catalog import all_reports
from tunelift.sources.schemas import AUDIO_FEATURES


def make_chart_entry(
    line_no: int,
    song: str,
    rank: int,
    country: str,
    day: str,
    explicit: bool | None,
    danceability: float,
) -> tuple:
    return (
        line_no,
        song,
        song,
        None,
        rank,
        None,
        None,
        country,
        f"2025-01-{day}",
        None,
        explicit,
        None,
        None,
        None,
        danceability,
    )


def make_history_row(
    line_no: int, published_at: str, music_class: int, views: int, title: str
) -> tuple:
    return (
        line_no,
        f"h{line_no}",
        title,
        None,
        iso_timestamp(published_at),
        ("c", "Old", 9, 1000),
        music_class,
        views,
    )


INPUT_TABLES = {
    "markets": [("IT", "Europe"), ("US", "America")],
    "chart_entries": [
        make_chart_entry(1, "Dawn", 1, "IT", "01", True, 0.25),
        make_chart_entry(2, "Rain", 2, "IT", "08", False, 0.75),
        make_chart_entry(3, "Rain", 12, "US", "14", None, 0.5),
        make_chart_entry(4, "Neon", 1, "JP", "08", True, math.nan),
    ],
    # v5 is exactly an hour late, and v2 is replayed three and a half days late.
    "upload_events": [
        event(1, "v1", "01 00:00", "Dawn", "Ann", subscribers=999),
        event(2, "v2", "05 00:00", "Rain", "Bob", subscribers=99),
        event(3, "v3", "08 05:00", "Rain", "Bob", subscribers=1999),
        event(4, "v4", "08 12:00", subscribers=1999),
        event(5, "v5", "08 11:00", "Neon", "Cy", subscribers=99, received="08 13:00"),
        event(6, "v2", "05 00:00", "Rain", "Bob", subscribers=99, received="08 14:00"),
    ],
    # The ratios (views + 1) / (subscribers + 1) are 1, 2, 8, 0.5 and 8.
    "video_stats": [
        (video_no, f"v{video_no}", "c", at("20 00:00"), views)
        for video_no, views in enumerate([999, 199, 15_999, 999, 799], 1)
    ],
    # The values of log10(views + 1) are 1, 1, 1, 1, 2 and 3.
    "video_history": [
        make_history_row(1, "01 00:01", 0, 9, "#Café #café"),
        make_history_row(2, "01 00:02", 0, 9, "#cafe\N{COMBINING ACUTE ACCENT}"),
        make_history_row(3, "01 00:03", 0, 9, "#CAFÉ!"),
        make_history_row(4, "01 00:04", 2, 9, "#tea#café"),
        make_history_row(5, "01 00:05", 2, 99, "at the #café"),
        make_history_row(6, "02 05:00", 2, 999, "café #café_2"),
    ],
}

BUSY_HOURS = {(4, 0): f"5|2|9|{10**0.2:g}", (5, 5): "1|1|999|100"}
CORRELATIONS_WITH_VIEWS = {
    **dict.fromkeys(["total_subscribers", "total_views", "year", "month"], "-|-"),
    **dict.fromkeys(
        ["day_of_week", "hour"], f"{math.sqrt(27 / 35):g}|{math.sqrt(3 / 5):g}"
    ),
    "music_track": f"{math.sqrt(3 / 7):g}|{math.sqrt(12 / 25):g}",
}
# (historical count, live count) per feature and bucket, out of six historical videos and five uploads.
BUCKET_COUNTS = {
    "total_subscribers": {1: (6, 0), 2: (0, 2), 3: (0, 1), 4: (0, 2)},
    "year": {2025: (6, 5)},
    "month": {1: (6, 5)},
    "day_of_week": {1: (0, 1), 4: (5, 4), 5: (1, 0)},
    "music_track": {0: (3, 1), 1: (0, 2), 2: (3, 2)},
}


def format_confidence_interval(mean: float, error_factor: float) -> str:
    """Format a geometric mean and its 95% confidence interval, given the multiplicative standard error."""
    return f"{mean:g}|{mean / error_factor**1.96:g}|{mean * error_factor**1.96:g}"


def drift(feature: str) -> str:
    counts = BUCKET_COUNTS[feature]
    smoothing = len(counts) / 2
    shares = [
        ((baseline + 0.5) / (6 + smoothing), (live + 0.5) / (5 + smoothing))
        for baseline, live in counts.values()
    ]
    psi = sum(
        (live - baseline) * math.log(live / baseline) for baseline, live in shares
    )
    return ";".join(
        f"{feature}|{bucket}|{n_baseline}|{n_live}|{baseline:g}|{live:g}|{psi:g}"
        for (bucket, (n_baseline, n_live)), (baseline, live) in zip(
            counts.items(), shares
        )
    )


EXPECTED_RESULTS = {
    "audio_profile_rollup": """
        3|2025-01|Europe|IT|2|2|0.5|-|-|-|0.5; 3|2025-01|America|US|1|1|0.5|-|-|-|-;
        2|2025-01|Europe|all|2|2|0.5|-|-|-|0.5; 2|2025-01|America|all|1|1|0.5|-|-|-|-;
        1|2025-01|all|all|3|2|0.5|-|-|-|0.5; 0|all|all|all|3|2|0.5|-|-|-|0.5
    """,
    "late_event_report": "0|6|2|1; 60|6|2|1; 600|6|2|1; 3600|6|1|0; 86400|6|1|0; 604800|6|0|0",
    "dashboard_date_histogram": """
        08 00:00|0|0|0|0; 08 06:00|0|0|0|0; 08 12:00|0|1|1|1;
        08 00:00|1|0|0|0; 08 06:00|1|0|0|0; 08 12:00|1|0|0|0;
        08 00:00|2|1|1|1; 08 06:00|2|0|0|1; 08 12:00|2|0|0|1
    """,
    "chart_entry_effect": "Rain|08|1|1|3",
    "rising_uncharted_tracks": "30|1|Rain|Bob|1|1|1|08; 06|1|Neon|Cy|1|1|1|-",
    "audio_features_vs_views": ";".join(
        (
            f"{name}|3|{math.sqrt(4 / 7):g}|{math.log(16):g}"
            if name == "danceability"
            else f"{name}|0|-|-"
        )
        for name in AUDIO_FEATURES
    ),
    "reach_by_chart_rank": f"""
        top_3|2|1|{format_confidence_interval(math.sqrt(8), math.sqrt(8))}; uncharted|2|1|{format_confidence_interval(4, 2)}; no_music|1|1|0.5|-|-
    """,
    "within_channel_music_lift": f"c|2|3|3|{format_confidence_interval(10, 10 ** math.sqrt(1 / 3))}",
    "viral_outliers": "h6|c|02 05:00|2|999|9|111",
    "hashtag_performance": f"café|5|1|135|{10**0.2:g}|0.4",
    "posting_time_heatmap": ";".join(
        f"{day}|{hour}|{BUSY_HOURS.get((day, hour), '0|0|-|-')}"
        for day, hour in product(range(1, 8), range(24))
    ),
    "feature_correlations": ";".join(
        f"{name}|views|6|{correlations}; {name}|likes|0|-|-; {name}|comments|0|-|-"
        for name, correlations in CORRELATIONS_WITH_VIEWS.items()
    ),
    "feature_drift": ";".join(map(drift, BUCKET_COUNTS)),
}


@pytest.fixture(scope="module")
def world_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(
        spark, INPUT_TABLES, str(tmp_path_factory.mktemp("world"))
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_computed_result(spark, world_dir, name):
    assert_result_equals(all_reports()[name](spark, world_dir), EXPECTED_RESULTS[name])
