"""Test that special handling of skewed keys does not change job results."""

import random

import pytest

from tests.comparison import assert_same_rows, run_sql_definition, create_df
from tunelift.operators.joins import lookup
from tunelift.plans.channels.gains import attribute_view_gains
from tunelift.plans.charts import collaboration
from tunelift.plans.charts.collaboration import count_partners, rank_collaborators
from tunelift.plans.collector.polling import track_quota
from tunelift.sources.tables import read_table, read_tables
from tunelift.streaming.first_day import summarize_first_day


def test_hub_nodes_match_pairwise_edges_for_large_artist_lists(spark):
    rng = random.Random(0)
    names = [f"Artist {i}" for i in range(60)]
    sizes = [1, 1, 1, 2, 2, 2, 3, 3, 4, 4] * 3 + [9, 12, 12, 25]
    credits = [", ".join(rng.sample(names, size)) for size in sizes] + [
        "Alone",
        "",
        None,
    ]
    rows = [
        (i, f"song {i}", artists) for i, artists in enumerate(credits + credits[-5:])
    ]
    chart = create_df(spark, "line_no bigint, spotify_id string, artists string", rows)
    assert_same_rows(
        rank_collaborators(chart, crowd=3), rank_collaborators(chart, crowd=25)
    )


def test_count_partners_avoids_join_explosion_for_large_artist_list(spark, monkeypatch):
    rows = [(f"a{i}", hub) for i in range(5000) for hub in ("huge", f"own{i}")]
    rows += [
        (f"guest{i}-{guest}", f"own{i}") for i in range(5000) for guest in range(9)
    ]
    edges = create_df(
        spark,
        "artist string, partner string",
        [("a0", "a1"), ("a0", "guest0-0"), ("a0", "guest1-0")],
    )
    joined = []
    monkeypatch.setattr(
        collaboration,
        "lookup",
        lambda *args: joined.append(lookup(*args)) or joined[-1],
    )
    counts = dict(
        count_partners(
            edges, create_df(spark, "artist string, hub string", rows)
        ).collect()
    )
    assert counts == {artist: 5008 if artist[0] == "a" else 9 for artist, _ in rows} | {
        "a0": 5009
    }
    assert max(df.count() for df in joined) <= len(rows)


@pytest.mark.parametrize("crowd", [0, 1000])
def test_first_day_metrics_match_for_join_and_cumulative_strategies(
    spark, odd_dir, as_if_large, crowd
):
    expected = run_sql_definition("stream_first_day_metrics", odd_dir)
    publications = spark.createDataFrame(expected.select(["video_id", "published_at"]))
    video_stats = (
        read_table(spark, odd_dir, "video_stats").filter("view_count >= 0").distinct()
    )
    assert_same_rows(summarize_first_day(publications, video_stats, crowd), expected)


def test_view_gains_are_unchanged_when_hot_key_is_split(spark, odd_dir, as_if_large):
    gains = attribute_view_gains(read_table(spark, odd_dir, "video_stats"), crowd=20)
    assert_same_rows(gains, run_sql_definition("channel_daily_view_gains", odd_dir))


@pytest.mark.parametrize("quota", [0, 1, 301])
def test_quota_exceeded_time_matches_running_total_over_all_requests(
    spark, odd_dir, quota
):
    polls, lookups = read_tables(
        spark, odd_dir, "search_responses", "channel_responses"
    )
    expected = spark.sql(
        """
        WITH requests AS (
            SELECT DISTINCT poll_id, channel_id, polled_at AS sent_at, 100 AS cost FROM {polls}
            UNION ALL SELECT run_id, channel_id, started_at, 1 FROM {lookups}
        ), running AS (
            SELECT *, sum(cost) OVER (PARTITION BY channel_id, date(sent_at) ORDER BY sent_at) AS spent FROM requests
        )
        SELECT channel_id, date(sent_at) AS day, min(sent_at) FILTER (WHERE spent > {quota}) AS exceeded_at
        FROM running GROUP BY ALL
        """,
        polls=polls,
        lookups=lookups,
        quota=quota,
    )
    assert_same_rows(
        track_quota(polls, lookups, quota).select(*expected.columns), expected
    )
