"""Tests for the auxiliary models, evaluated on holdout data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql_definition, create_df
from tunelift.models.early_views import early_views_forecast
from tunelift.models.new_videos import (
    predict_virality,
    prediction_intervals,
    viral_probability,
)
from tunelift.models.recommendations import recommend_tracks, suggest_tracks
from tunelift.models.songs import (
    chart_survival_forecast,
    cluster_songs_by_sound,
    forecast_survival,
)
from tunelift.records.events import TRACK_KEYS
from tunelift.session import session_settings
from tunelift.sources.schemas import AUDIO_FEATURES
from tunelift.sources.tables import read_table, table_path


def area_under_curve(outcome: pd.Series, probability: pd.Series) -> float:
    return (probability.rank()[outcome].mean() - (outcome.sum() + 1) / 2) / (
        ~outcome
    ).sum()


def split_train_test_by_time(
    videos: pd.DataFrame, days: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_holdout = videos["published_at"] > videos["published_at"].max() - pd.Timedelta(
        days=days
    )
    return videos[~is_holdout], videos[is_holdout]


def test_prediction_intervals(spark, data_dir, sample_dir):
    train, holdout = split_train_test_by_time(
        run_sql_definition("history_videos", data_dir).to_pandas(), 90
    )
    result = prediction_intervals(spark, data_dir).toPandas()
    assert dict(zip(result["video_id"], result["actual_views"])) == dict(
        zip(holdout["video_id"], holdout["views"])
    )
    assert result.eval("0 <= views_low <= predicted_views <= views_high < inf").all()
    if data_dir == sample_dir:
        assert (
            0.7 <= result.eval("views_low <= actual_views <= views_high").mean() <= 0.9
        )
        baseline_width = np.ptp(np.quantile(np.log1p(train["views"]), [0.1, 0.9]))
        assert (
            np.log1p(result["views_high"]) - np.log1p(result["views_low"])
        ).mean() <= 0.7 * baseline_width


def test_viral_probability(spark, data_dir, sample_dir):
    _, holdout = split_train_test_by_time(
        run_sql_definition("history_videos", data_dir)
        .to_pandas()
        .query("total_subscribers > 0"),
        90,
    )
    result = viral_probability(spark, data_dir).toPandas()
    went_viral = holdout.set_index("video_id").eval("views > total_subscribers")
    assert dict(zip(result["video_id"], result["went_viral"])) == went_viral.to_dict()
    assert result["probability"].between(0, 1).all()
    if data_dir == sample_dir:
        assert area_under_curve(result["went_viral"], result["probability"]) >= 0.7
        assert result["probability"].mean() == pytest.approx(
            result["went_viral"].mean(), abs=0.1
        )


def test_holdout_views_do_not_leak_into_viral_probability(spark, sample_dir):
    history = read_table(spark, sample_dir, "video_history")
    baseline = predict_virality(history).drop("went_viral").toArrow()
    is_holdout = F.col("video_id").isin(baseline["video_id"].to_pylist()) & (
        F.col("video_nviews") >= 0
    )
    perturbed = history.withColumn(
        "video_nviews", F.when(is_holdout, 1).otherwise(F.col("video_nviews"))
    )
    assert_same_rows(predict_virality(perturbed).drop("went_viral"), baseline)


def test_chart_survival(spark, data_dir, sample_dir):
    rankings = (
        run_sql_definition("placings", data_dir)
        .to_pandas()
        .set_index(["spotify_id", "country"])
        .sort_index()
    )
    last_day = rankings["day"].max()
    holdout = rankings[rankings["day"] == last_day - pd.Timedelta(days=7)]
    result = (
        chart_survival_forecast(spark, data_dir)
        .toPandas()
        .set_index(["spotify_id", "country"])
        .sort_index()
    )
    assert result["daily_rank"].to_dict() == holdout["daily_rank"].to_dict()
    assert list(result["stayed"]) == list(
        holdout.index.isin(rankings[rankings["day"] == last_day].index)
    )
    assert result["probability"].between(0, 1).all()
    if data_dir == sample_dir:
        assert area_under_curve(result["stayed"], result["probability"]) >= 0.7


def test_future_charts_do_not_leak_into_survival_forecast(spark, sample_dir):
    chart = read_table(spark, sample_dir, "chart_entries")
    forecast_day = run_sql_definition("placings", sample_dir).to_pandas()[
        "day"
    ].max() - pd.Timedelta(days=7)
    is_future = F.col("snapshot_date") > forecast_day.isoformat()
    perturbed = chart.withColumn(
        "spotify_id",
        F.when(is_future, F.reverse("spotify_id")).otherwise(F.col("spotify_id")),
    )
    assert_same_rows(
        forecast_survival(perturbed).drop("stayed"),
        forecast_survival(chart).drop("stayed"),
    )


def test_audio_feature_clusters(spark, data_dir, sample_dir):
    chart = pd.read_parquet(table_path(data_dir, "chart_entries")).dropna(
        subset=["spotify_id", *AUDIO_FEATURES]
    )
    songs = (
        chart.sort_values("line_no")
        .drop_duplicates("spotify_id")
        .set_index("spotify_id")
        .sort_index()
    )
    features = songs[AUDIO_FEATURES].astype(float)
    features = (
        (features - features.mean())
        / features.std(ddof=0).where(features.nunique() > 1)
    ).fillna(0)
    result = (
        cluster_songs_by_sound(spark, data_dir)
        .toPandas()
        .set_index("spotify_id")
        .sort_index()
    )
    assert result["name"].to_dict() == songs["name"].to_dict()
    assert result["cluster"].between(0, 5).all()
    clusters = features.groupby(result["cluster"])
    assert list(result["distance"]) == pytest.approx(
        np.linalg.norm(features - clusters.transform("mean"), axis=1)
    )
    min_distances = np.linalg.norm(
        features.to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
    ).min(axis=1)
    assert np.isclose(min_distances, result["distance"]).mean() >= 0.95
    if data_dir == sample_dir:
        assert (result["distance"] ** 2).mean() <= 5.4


def test_track_recommendations(spark, data_dir, sample_dir):
    videos = (
        run_sql_definition("uploads", data_dir)
        .to_pandas()
        .dropna(subset=["channel_id", "nfc_title", "nfc_artist"])
    )
    videos["track"] = list(zip(videos["nfc_title"], videos["nfc_artist"]))
    train, holdout = (
        split.groupby("channel_id")["track"].agg(set)
        for split in split_train_test_by_time(videos, 7)
    )
    known_tracks = set().union(*train)
    result = recommend_tracks(spark, data_dir).toArrow()
    channels = result.to_pandas().sort_values("position").groupby("channel_id")
    assert set(channels.groups) == set(train.index)
    hits = random_hits = 0
    for channel, rows in channels:
        recommended = set(zip(*(rows[name] for name in TRACK_KEYS)))
        candidates = known_tracks - train[channel]
        assert recommended <= candidates and list(rows["position"]) == list(
            range(1, len(recommended) + 1)
        )
        assert (
            len(recommended) == min(5, len(candidates))
            and rows["score"].is_monotonic_decreasing
        )
        hits += len(recommended & holdout.get(channel, set()))
        random_hits += (
            len(recommended)
            * len(candidates & holdout.get(channel, set()))
            / len(candidates)
        )
    if data_dir == sample_dir:
        assert hits >= 5 * random_hits
        assert_same_rows(recommend_tracks(spark, data_dir), result)


def test_recommendations_favor_similar_channels_and_handle_few_candidates(spark):
    jazz = [(f"jazz{i}", title) for i in range(8) for title in ("blue", "swing", "bop")]
    pop = [(f"pop{i}", "hit") for i in range(12)]
    interactions = create_df(
        spark,
        "channel_id string, track_title string",
        [*jazz, *pop, ("new", "blue"), ("new", "swing")],
    )
    result = suggest_tracks(
        interactions.selectExpr(
            "*", "'' AS track_artist", "timestamp_seconds(0) AS published_at"
        )
    )
    new_channel_rows = result.where("channel_id = 'new'").orderBy("position").collect()
    assert [row["track_title"] for row in new_channel_rows] == ["bop", "hit"]


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(0)
    sizes = rng.choices([3, 60], k=40)
    channel_tracks = {
        f"c{i}": set(rng.choices(range(90), range(90, 0, -1), k=size))
        for i, size in enumerate(sizes)
    }
    popularity = {
        track: sum(track in tracks for tracks in channel_tracks.values())
        for track in set().union(*channel_tracks.values())
    }
    track_ranks = {
        track: rank
        for rank, track in enumerate(
            sorted(popularity, key=lambda track: (-popularity[track], track))
        )
    }
    hashes = (
        spark.range(90)
        .select(*(F.xxhash64(F.lit(hash_no), "id") for hash_no in range(16)))
        .collect()
    )
    minhashes = {
        name: np.min([hashes[track_ranks[track]] for track in tracks], axis=0)
        for name, tracks in channel_tracks.items()
    }

    def get_top_five_tracks(channel: str) -> list[str]:
        buckets = [
            [
                channel_tracks[name]
                for name in channel_tracks
                if minhashes[name][i] == minhashes[channel][i]
            ]
            for i in range(16)
        ]

        def score(track: int) -> float:
            votes = (
                10**6 * sum(track in tracks for tracks in bucket) // (len(bucket) + 5)
                for bucket in buckets
            )
            return sum(votes) / 16 + 10**6 * popularity[track] / len(channel_tracks)

        candidates = sorted(
            popularity.keys() - channel_tracks[channel],
            key=lambda track: (-score(track), track_ranks[track]),
        )
        return [f"{track:02}" for track in candidates[:5]]

    rows = [
        (channel, f"{track:02}")
        for channel, tracks in channel_tracks.items()
        for track in tracks
    ]
    interactions = create_df(spark, "channel_id string, track_title string", rows)
    result = suggest_tracks(
        interactions.selectExpr(
            "*", "'' track_artist", "timestamp_seconds(0) published_at"
        ),
        first_depth=8,
    )
    recommended = (
        result.toPandas()
        .sort_values("position")
        .groupby("channel_id")["track_title"]
        .agg(list)
    )
    assert recommended.to_dict() == {
        channel: get_top_five_tracks(channel) for channel in channel_tracks
    }


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_bytes_per_interaction_are_bounded_for_large_buckets(spark):
    # Each channel samples 12 of 3,000 tracks over 100 days, heavily skewed toward popular tracks.
    interactions = spark.range(24_000).selectExpr(
        "string(id DIV 12) AS channel_id",
        "string(int(pow(3000, pmod(xxhash64(id, 1), 10000) / 10000))) AS track_title",
        "'' AS track_artist",
        "timestamp_seconds(pmod(xxhash64(id, 2), 100 * 86400)) AS published_at",
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert suggest_tracks(interactions).count() == 5 * 2000
    assert (get_shuffle_write_bytes(spark) - bytes_before) / 24_000 < 1500


def test_no_recommendations_for_channel_that_used_every_track(spark):
    interactions = create_df(
        spark,
        "channel_id string, track_title string",
        [("all", "a"), ("all", "b"), ("one", "a")],
    )
    result = suggest_tracks(
        interactions.selectExpr(
            "*", "'' AS track_artist", "timestamp_seconds(0) AS published_at"
        )
    )
    assert list(map(tuple, result.select("channel_id", "track_title").collect())) == [
        ("one", "b")
    ]


def test_early_views_forecast(spark, data_dir, sample_dir):
    readings = (
        run_sql_definition("readings", data_dir)
        .to_pandas()
        .merge(run_sql_definition("uploads", data_dir).to_pandas(), on="video_id")
    )
    readings = readings.assign(
        hours=(readings["read_at"] - readings["published_at"]) / pd.Timedelta(hours=1)
    ).sort_values("hours")
    _, holdout = split_train_test_by_time(
        readings.query("0 < hours <= 24")
        .groupby("video_id")
        .tail(1)
        .set_index("video_id"),
        14,
    )
    settled_views = (
        readings.query("hours >= 168").groupby("video_id")["view_count"].first()
    )
    result = early_views_forecast(spark, data_dir).toPandas().set_index("video_id")
    assert result["early_views"].to_dict() == holdout["view_count"].to_dict()
    assert (
        result["actual_views"].dropna().to_dict()
        == settled_views[settled_views.index.isin(holdout.index)].to_dict()
    )
    assert result.eval("early_views <= predicted_views < inf").all()
    if data_dir == sample_dir:
        log_views = np.log1p(result.dropna())
        rmse = np.sqrt(
            np.mean((log_views["predicted_views"] - log_views["actual_views"]) ** 2)
        )
        assert rmse <= 0.7 * (log_views["early_views"] - log_views["actual_views"]).std(
            ddof=0
        )


def test_future_holdout_readings_do_not_leak_into_early_views_forecast(
    spark, sample_dir, tmp_path
):
    baseline = early_views_forecast(spark, sample_dir)
    is_future = F.col("view_count") == F.col("actual_views")
    videos_with_growth = baseline.where("actual_views > early_views")
    stats = read_table(spark, sample_dir, "video_stats").join(
        videos_with_growth, "video_id", "left"
    )
    perturbed = stats.withColumn(
        "view_count", F.when(is_future, 10**9).otherwise(F.col("view_count"))
    )
    perturbed.write.parquet(table_path(tmp_path, "video_stats"))
    read_table(spark, sample_dir, "upload_events").write.parquet(
        table_path(tmp_path, "upload_events")
    )
    assert_same_rows(
        early_views_forecast(spark, str(tmp_path)).drop("actual_views"),
        baseline.drop("actual_views"),
    )
