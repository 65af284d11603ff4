"""Test sketches, resampling and iterative solvers against NumPy and pandas reference results."""

import unicodedata
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_sql_definition, records
from tunelift.jobs.track_reach import (
    approx_track_reach,
    estimate_reach,
    publish_weekly_sketches,
)
from tunelift.plans.charts.collaboration import artist_collaboration_rank
from tunelift.plans.music.effects import track_effects_net_of_channel
from tunelift.plans.music.lift import approx_metric_quantiles, music_lift_confidence
from tunelift.records.events import TRACK_KEYS
from tunelift.sources.tables import table_path

NFC_TRACK_COLUMNS = ["nfc_title", "nfc_artist"]


def test_track_reach_approximates_exact_distinct_counts(spark, data_dir):
    events = (
        run_sql_definition("valid_events", data_dir)
        .to_pandas()
        .dropna(subset=["channel_id", *NFC_TRACK_COLUMNS])
    )
    week_starts = (
        pd.to_datetime(events["published_on"])
        .dt.to_period("W")
        .dt.start_time.dt.strftime("%Y-%m-%d")
    )
    period_events = pd.concat(
        [events.assign(period=week_starts), events.assign(period="all")]
    )
    expected = period_events.groupby([*NFC_TRACK_COLUMNS, "period"])["channel_id"].agg(
        ["size", "nunique"]
    )
    actual = (
        approx_track_reach(spark, data_dir)
        .toPandas()
        .set_index([*TRACK_KEYS, "period"])
        .sort_index()
    )
    assert actual["n_events"].to_dict() == expected["size"].to_dict()
    assert actual["approx_channels"].to_numpy() == pytest.approx(
        expected["nunique"].to_numpy(), rel=0.05, abs=1
    )


def test_stored_sketches_estimate_reach_over_week_range(spark, tmp_path):
    events = spark.range(90_000).selectExpr(
        "'t' AS track_title",
        "'a' AS track_artist",
        "true AS has_track",
        "string(id - id DIV 30000 * 10000) AS channel_id",
        "timestamp_seconds(1736121600 + id DIV 30000 * 604800) AS published_at",
    )
    sketches = publish_weekly_sketches(events, str(tmp_path))
    actual = estimate_reach(sketches, date(2025, 1, 13), date(2025, 1, 20)).first()
    assert actual["n_events"] == 60_000
    assert actual["approx_channels"] == pytest.approx(50_000, rel=0.04)


def test_metric_quantiles_are_within_rank_error_bounds(spark, data_dir):
    videos = run_sql_definition("history_videos", data_dir).to_pandas()
    actual = records(approx_metric_quantiles(spark, data_dir))
    assert len(actual) == 45
    for row in actual:
        counts = videos.loc[
            videos["music_track"] == row["music_category"], row["metric"]
        ].dropna()
        value = row["approx_value"]
        quantile = row["percentile"] / 100
        n = row["n_videos"]
        assert n == len(counts) and value in counts.to_numpy()
        assert (counts < value).sum() <= (quantile + 0.001) * n + 1
        assert (counts <= value).sum() >= (quantile - 0.001) * n - 1


def test_lift_confidence_interval_matches_channel_bootstrap(spark, data_dir):
    videos = (
        run_sql_definition("history_videos", data_dir)
        .to_pandas()
        .dropna(subset="channel_id")
    )
    actual = music_lift_confidence(spark, data_dir).toArrow()
    assert actual.num_rows == 6
    for row in records(actual):
        y = (
            np.log1p(videos[row["metric"]]) - np.log1p(videos["total_subscribers"])
        ).dropna()
        channels = (
            y.groupby([videos["channel_id"], videos["music_track"]])
            .agg(["sum", "size"])
            .unstack(fill_value=0)
        )
        n = len(channels)
        weights = np.vstack(
            [np.ones(n), np.random.default_rng(0).multinomial(n, [1 / n] * n, 10_000)]
        )
        music_means, baseline_means = (
            weights @ channels["sum", category] / (weights @ channels["size", category])
            for category in (row["music_category"], 0)
        )
        lift, *bootstrap_lifts = np.exp(music_means - baseline_means)
        assert row["n_videos"] == channels["size", row["music_category"]].sum()
        assert row["lift"] == pytest.approx(lift, rel=1e-9)
        assert 0 < row["lift_low"] <= row["lift_high"]
        if n >= 50:
            assert 0.005 < np.mean(np.less(bootstrap_lifts, row["lift_low"])) < 0.06
            assert 0.94 < np.mean(np.less(bootstrap_lifts, row["lift_high"])) < 0.995
    assert_same_rows(music_lift_confidence(spark, data_dir), actual)


def test_artist_rank_matches_pagerank_power_iteration(spark, data_dir):
    chart = pd.read_parquet(table_path(data_dir, "chart_entries")).dropna(
        subset="spotify_id"
    )
    credits = (
        chart.sort_values("line_no").drop_duplicates("spotify_id")["artists"].dropna()
    )
    artist_sets = [
        {unicodedata.normalize("NFC", name.strip(" ")) for name in text.split(", ")}
        - {""}
        for text in credits
    ]
    index = {name: i for i, name in enumerate(sorted(set().union(*artist_sets)))}
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in (pair for names in artist_sets for pair in permutations(names, 2)):
        adjacency[index[src], index[dst]] += 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(len(index), 1 / len(index))
    for _ in range(300):
        scores = 0.85 * scores / weights.sum(axis=1) @ weights + 0.15 / len(index)

    actual = artist_collaboration_rank(spark, data_dir).toPandas().sort_values("artist")
    assert list(actual["artist"]) == list(index)
    assert list(actual["n_songs"]) == [
        sum(name in names for names in artist_sets) for name in index
    ]
    assert list(actual["n_partners"]) == list((adjacency > 0).sum(axis=1))
    assert list(actual["score"]) == pytest.approx(scores, rel=1e-7)


def test_track_effects_match_dense_ridge_solution(spark, data_dir):
    latest_stats = (
        run_sql_definition("readings", data_dir)
        .to_pandas()
        .query("is_latest")
        .drop(columns="channel_id")
    )
    videos = (
        run_sql_definition("uploads", data_dir)
        .to_pandas()
        .dropna(subset=["channel_id", *NFC_TRACK_COLUMNS])
    )
    samples = videos.merge(latest_stats, on="video_id")
    samples = samples[
        samples["read_at"] - samples["published_at"] >= pd.Timedelta(hours=72)
    ]
    tracks = samples.groupby(NFC_TRACK_COLUMNS)
    design = np.hstack(
        [pd.get_dummies(tracks.ngroup()), pd.get_dummies(samples["channel_id"])]
    ).astype(float)
    y = np.log1p(samples["view_count"])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (y - y.mean())
    )

    actual = (
        track_effects_net_of_channel(spark, data_dir)
        .toPandas()
        .set_index(TRACK_KEYS)
        .sort_index()
    )
    assert actual["n_videos"].to_dict() == tracks.size().to_dict()
    assert actual["n_channels"].to_dict() == tracks["channel_id"].nunique().to_dict()
    assert list(actual["view_multiplier"]) == pytest.approx(
        np.exp(effects[: tracks.ngroups]), rel=1e-7
    )
