"""Tests for the views, likes and comments models and their downstream consumers.

The full-size models are trained once, on the sample tables. Tests of training logic fit only a few trees.
"""

import json
from datetime import timedelta
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql_definition, create_df, records
from tunelift.cli import main
from tunelift.jobs.backfill import backfill_scenario_scores
from tunelift.jobs.end_to_end import landed_files_to_live_index, responses_to_index
from tunelift.models import evaluation, planning, scenarios, tuning
from tunelift.models.boosting import AggregatedTrainingData, TreeSettings
from tunelift.models.metric_models import MetricModels, ModelStore, predicted_log
from tunelift.models.training import (
    predict_history,
    load_saved_models,
    show_preview,
    train_metric_models,
    train_models,
)
from tunelift.plans.dashboards.predictions import (
    DashboardFilter,
    aggregate_panels,
    saved_dashboard_panels,
)
from tunelift.records.history import FEATURES, METRICS, get_valid_rows
from tunelift.records.music import SCENARIOS
from tunelift.sources.tables import read_table
from tunelift.storage.versions import VersionedFolder, read_published_table
from tunelift.streaming.scoring import (
    METADATA_COLUMNS,
    index_event_log,
    score_upload_stream,
)

SMALL_TREE_SETTINGS = TreeSettings(n_trees=4)


@pytest.fixture(scope="module")
def trained(spark, sample_dir) -> pd.DataFrame:
    return (
        train_metric_models(spark, sample_dir)
        .toPandas()
        .set_index("line_no")
        .sort_index()
    )


@pytest.fixture(scope="module")
def walk_trees(spark, sample_dir, trained):
    """Return a function that scores feature rows directly with a metric's saved Spark ML pipeline."""
    pipelines = load_saved_models(spark, sample_dir).pipelines

    def predict(metric: str, rows: pd.DataFrame) -> np.ndarray:
        features = create_df(
            spark,
            ", ".join(f"{name} bigint" for name in FEATURES),
            rows[list(FEATURES)].astype("int64").to_numpy(),
        )
        return (
            pipelines[metric]
            .transform(features)
            .select("prediction")
            .toArrow()["prediction"]
            .to_numpy()
        )

    return predict


@pytest.fixture(scope="module")
def index(spark, sample_dir, trained):
    return index_event_log(spark, sample_dir)


def as_counts(log_predictions: np.ndarray) -> list[int]:
    return list(np.floor(np.expm1(log_predictions).clip(0) + 0.5).astype("int64"))


def rms(values) -> float:
    return np.sqrt(np.mean(np.square(values)))


def load_expected_by_video(name: str, data_dir: str) -> pd.DataFrame:
    return (
        run_sql_definition(name, data_dir)
        .to_pandas()
        .set_index("video_id")
        .sort_index()
    )


def load_valid_history(data_dir: str) -> pd.DataFrame:
    return (
        run_sql_definition("checked_history", data_dir)
        .to_pandas()
        .query("problem.isna()")
        .set_index("line_no")
        .sort_index()
    )


def test_training_predicts_every_valid_row(spark, sample_dir, trained, walk_trees):
    valid_history = load_valid_history(sample_dir)
    assert list(trained.index) == list(valid_history.index)
    for metric, model in load_saved_models(spark, sample_dir).pipelines.items():
        gbt = model.stages[-1]
        assert (
            gbt.getNumTrees,
            gbt.getMaxDepth(),
            gbt.getMaxBins(),
            gbt.getStepSize(),
        ) == (100, 5, 32, 0.1)
        log_predictions = np.log1p(trained[f"predicted_{metric}"])
        labels = np.log1p(valid_history[metric])
        assert list(log_predictions) == pytest.approx(walk_trees(metric, valid_history))
        assert rms((log_predictions - labels).dropna()) <= 0.7 * labels.std()


def test_aggregated_training_matches_row_level_training(spark, sample_dir):
    df = get_valid_rows(read_table(spark, sample_dir, "video_history")).withColumn(
        "label", F.log1p("likes")
    )
    scored_df = (
        AggregatedTrainingData(df)
        .fit("likes", SMALL_TREE_SETTINGS)
        .transform(df.where("label IS NOT NULL"))
    )
    # Clear the metadata: binning marks features as unordered categories, but subscribers and years are ordinal.
    ordinal_df = scored_df.withMetadata("features", {})
    comparison_df = (
        GBTRegressor(maxIter=SMALL_TREE_SETTINGS.n_trees, predictionCol="plain")
        .fit(ordinal_df)
        .transform(ordinal_df)
    )
    assert comparison_df.agg(F.expr("max(abs(prediction - plain))")).first()[0] < 1e-9


def test_aggregated_training_matches_standard_gbt_error_for_slow_growing_channel(spark):
    df = spark.range(5000).selectExpr(
        "1000000 + 2 * id AS total_subscribers",
        "2024 AS year",
        "1 AS month",
        "1 AS day_of_week",
        "0 AS music_track",
    )
    df = df.selectExpr(
        "*",
        "bigint(exp((total_subscribers - 990000) / 1500)) AS views",
        "log1p(views) AS label",
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    baseline_model = Pipeline(
        stages=[assembler, GBTRegressor(maxIter=SMALL_TREE_SETTINGS.n_trees)]
    ).fit(df)
    error, baseline_error = (
        model.transform(df)
        .selectExpr("sqrt(avg(pow(prediction - label, 2))) / stddev(label)")
        .first()[0]
        for model in (
            AggregatedTrainingData(df, ["views"]).fit("views", SMALL_TREE_SETTINGS),
            baseline_model,
        )
    )
    assert error <= min(0.7, 1.1 * baseline_error)


def test_preview_shows_first_twenty_rows(spark, sample_dir, trained, capsys):
    show_preview(
        read_table(spark, sample_dir, "video_history"),
        load_saved_models(spark, sample_dir),
    )
    header, *lines = (line.split() for line in capsys.readouterr().err.splitlines())
    assert header[-3:] == [f"predicted_{metric}" for metric in METRICS]
    assert [int(line[0]) for line in lines] == list(trained.index[:20])
    assert [float(line[-3]) for line in lines] == pytest.approx(
        list(trained["predicted_views"].iloc[:20])
    )


def test_retraining_on_reordered_edge_case_rows_publishes_equivalent_models(
    spark, odd_dir, tmp_path
):
    history = read_table(spark, odd_dir, "video_history")
    store = ModelStore(spark, str(tmp_path / "models"))
    versions = [
        train_models(df, store, str(tmp_path / "rejects"), SMALL_TREE_SETTINGS)
        for df in (history, history.repartition(7))
    ]
    assert versions == [1, 2]
    assert_same_rows(
        predict_history(history, store.load()), predict_history(history, store.load(1))
    )
    invalid_rows = (
        run_sql_definition("checked_history", odd_dir)
        .select(["line_no", "problem"])
        .drop_null()
    )
    assert_same_rows(
        read_published_table(spark, str(tmp_path / "rejects")).select(
            "line_no", "problem"
        ),
        invalid_rows,
    )


def test_training_without_valid_rows_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="no usable training rows"):
        AggregatedTrainingData(
            get_valid_rows(
                read_table(spark, odd_dir, "video_history").where("music_track = 3")
            )
        )


def test_imported_pipelines_match_original_predictions(spark, sample_dir, tmp_path):
    df = get_valid_rows(read_table(spark, sample_dir, "video_history")).select(
        "line_no", *FEATURES, *METRICS
    )
    gbt = GBTRegressor(maxIter=3, maxDepth=8, maxBins=512)
    estimator = Pipeline(
        stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), gbt]
    )
    pipelines = {
        name: estimator.fit(df.select(*FEATURES, F.log1p(name).alias("label")).dropna())
        for name in METRICS
    }
    for metric, pipeline in pipelines.items():
        pipeline.save(str(tmp_path / metric))
    main(["adopt", *(f"--{name}={tmp_path / name}" for name in (*METRICS, "models"))])

    perturbed = df.withColumn(
        "total_subscribers",
        F.expr("explode(sequence(total_subscribers, total_subscribers + 1))"),
    )
    scored_df = (
        ModelStore(spark, str(tmp_path / "models")).load().with_forecast(perturbed)
    )
    for metric, pipeline in pipelines.items():
        assert (
            pipeline.transform(scored_df)
            .where(~predicted_log(metric).eqNullSafe(F.col("prediction")))
            .isEmpty()
        )

    PipelineModel(pipelines["views"].stages[:1]).save(str(tmp_path / "treeless"))
    with pytest.raises(ValueError, match="not a pipeline of boosted trees"):
        MetricModels.adopt(spark, dict.fromkeys(METRICS, str(tmp_path / "treeless")))


def test_scored_uploads(spark, sample_dir, index, walk_trees):
    scored_df = score_upload_stream(spark, sample_dir)
    assert len(scored_df.columns) == 29
    assert_same_rows(scored_df, index.drop(*METADATA_COLUMNS))
    result = scored_df.toPandas().set_index("video_id").sort_index()
    videos = load_expected_by_video("classified_uploads", sample_dir)
    source_columns = {
        name: name
        for name in ("title", "description", "total_subscribers", "total_views")
    } | {
        "published_at": "published_text",
        "music_track_title": "track_title",
        "music_track_artist": "track_artist",
        "music_track_title_normalized": "nfc_title",
        "music_track_artist_normalized": "nfc_artist",
        "music_track": "music_category",
    }
    for name, source in source_columns.items():
        pd.testing.assert_series_equal(result[name], videos[source], check_names=False)
    time_columns = ["year", "month", "day_of_week", "hour", "minute", "second"]
    parsed = (
        run_sql_definition("parse_upload_events", sample_dir)
        .to_pandas()
        .set_index("event_no")
        .loc[videos["event_no"]]
    )
    assert (result[time_columns].to_numpy() == parsed[time_columns].to_numpy()).all()
    for metric in METRICS:
        assert list(result[f"predicted_{metric}_chosen"]) == as_counts(
            walk_trees(metric, result)
        )
        for music_category, name in SCENARIOS.items():
            log_predictions = walk_trees(
                metric, result.assign(music_track=music_category)
            )
            assert list(result[f"predicted_{metric}_{name}"]) == as_counts(
                log_predictions
            )
    assert (
        result["predicted_views_chosen"].rank().corr(result["total_subscribers"].rank())
        > 0.5
    )


def test_backfill(spark, sample_dir, walk_trees):
    videos = load_expected_by_video("history_videos", sample_dir)
    result = (
        backfill_scenario_scores(spark, sample_dir)
        .toPandas()
        .join(videos[list(FEATURES)], on="video_id")
    )
    assert result.groupby("video_id")["scenario"].agg(
        sorted
    ).to_dict() == dict.fromkeys(videos.index, [0, 1, 2])
    assert result.eval("is_actual == (scenario == music_track)").all()
    for metric in METRICS:
        log_predictions = walk_trees(
            metric, result.assign(music_track=result["scenario"])
        )
        assert list(result[f"predicted_{metric}"]) == as_counts(log_predictions)


def test_channel_uplift_matches_index_totals(spark, sample_dir, index):
    channels = index.toPandas().groupby("channel_id")
    result = (
        scenarios.scenario_uplift_by_channel(spark, sample_dir)
        .toPandas()
        .set_index(["metric", "channel_id"])
    )
    for metric in METRICS:
        assert result.loc[metric, "n_uploads"].to_dict() == channels.size().to_dict()
        for name in SCENARIOS.values():
            totals = channels[f"predicted_{metric}_{name}"].sum()
            assert result.loc[metric, f"predicted_{name}"].to_dict() == totals.to_dict()
    assert (result.loc["views", "uplift_top"] > 1).mean() > 2 / 3


def test_upload_plan_selects_best_candidate_per_channel(spark, sample_dir, walk_trees):
    videos = (
        run_sql_definition("classified_uploads", sample_dir)
        .to_pandas()
        .dropna(subset="channel_id")
    )
    latest_uploads = (
        videos.sort_values(["published_at", "event_no"]).groupby("channel_id").tail(1)
    )
    candidates = pd.concat(
        latest_uploads.assign(
            ahead=days_ahead,
            day=latest_uploads["published_on"] + timedelta(days_ahead),
            music_track=music_category,
        )
        for days_ahead in range(1, 8)
        for music_category in SCENARIOS
    ).reset_index()
    days = pd.to_datetime(candidates["day"]).dt
    candidates = candidates.assign(
        year=days.year, month=days.month, day_of_week=(days.weekday + 1) % 7 + 1
    )
    result = (
        planning.next_upload_plan(spark, sample_dir)
        .toPandas()
        .set_index(["metric", "channel_id"])
        .sort_index()
    )
    for metric in METRICS:
        candidates["predicted"] = as_counts(walk_trees(metric, candidates))
        best = candidates.loc[
            candidates.groupby("channel_id")["predicted"].idxmax(),
            ["day", "music_track", "predicted"],
        ]
        assert (
            result.loc[metric, ["day", "music_category", "predicted_best"]].to_numpy()
            == best.to_numpy()
        ).all()
        baseline = candidates.query(
            "ahead == 7 and music_track == music_category"
        ).set_index("channel_id")
        assert (
            result.loc[metric, "predicted_as_before"].to_dict()
            == baseline["predicted"].to_dict()
        )


def test_feature_importance(spark, sample_dir, trained):
    valid_history = load_valid_history(sample_dir)
    metrics = (
        scenarios.model_feature_importance(spark, sample_dir)
        .toPandas()
        .sort_values("position")
        .groupby("metric")
    )
    assert set(metrics.groups) == set(METRICS)
    for metric, rows in metrics:
        assert [FEATURES[i] for i in rows["feature_index"]] == list(rows["feature"])
        assert (
            list(rows["position"]) == [1, 2, 3, 4, 5]
            and rows["feature"].iloc[0] == "total_subscribers"
        )
        assert (
            rows["importance"].is_monotonic_decreasing and rows["importance"].min() > 0
        )
        assert rows["importance"].sum() == pytest.approx(1)
        assert set(rows["n_training"]) == {valid_history[metric].count()}


def test_explanations_match_exact_shapley_values(spark, sample_dir, walk_trees):
    videos = load_expected_by_video("history_videos", sample_dir)
    feature_groups = {
        "size": ["total_subscribers"],
        "timing": ["year", "month", "day_of_week"],
        "music": ["music_track"],
    }
    baseline = videos.assign(
        total_subscribers=10_000, year=2024, month=6, day_of_week=4, music_track=0
    )
    expected = {f"from_{group}": 0 for group in feature_groups} | {
        "baseline_log": walk_trees("views", baseline)
    }
    for order in permutations(feature_groups):
        features = baseline.copy()
        before = expected["baseline_log"]
        for group in order:
            features[feature_groups[group]] = videos[feature_groups[group]]
            after = walk_trees("views", features)
            expected[f"from_{group}"] += (after - before) / 6
            before = after
    result = (
        scenarios.explain_predictions(spark, sample_dir)
        .toPandas()
        .set_index("video_id")
        .sort_index()
    )
    assert result["music_category"].to_dict() == videos["music_track"].to_dict()
    for name, values in (
        expected | {"predicted_log": walk_trees("views", videos)}
    ).items():
        assert list(result[name]) == pytest.approx(values, abs=1e-9)


def test_live_predictions_outperform_mean_baseline(
    spark, sample_dir, index, output_dir
):
    latest_readings = load_expected_by_video("readings", sample_dir).query("is_latest")
    measured_uploads = load_expected_by_video("uploads", sample_dir).join(
        latest_readings[["read_at", "view_count"]]
    )
    settled_uploads = measured_uploads[
        measured_uploads["read_at"] - measured_uploads["published_at"]
        >= pd.Timedelta(days=7)
    ]
    result = (
        evaluation.prediction_vs_actual(spark, sample_dir)
        .toPandas()
        .set_index("video_id")
    )
    assert result["actual_views"].to_dict() == settled_uploads["view_count"].to_dict()
    indexed = index.toPandas().set_index("video_id").loc[result.index]
    assert list(result["predicted_views"]) == list(indexed["predicted_views_chosen"])
    assert rms(result["log_error"]) <= 0.85 * np.log1p(result["actual_views"]).std()
    keys = ["week_start", "music_category"]
    weekly_errors = (
        read_published_table(spark, f"{output_dir}/weekly-errors")
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    assert weekly_errors.to_numpy() == pytest.approx(
        result.groupby(keys)["log_error"].agg(["size", "mean", rms]).to_numpy()
    )


def test_holdout_evaluation_and_report(spark, sample_dir, output_dir):
    videos = load_expected_by_video("history_videos", sample_dir)
    is_holdout = videos["published_at"] > videos["published_at"].max() - pd.Timedelta(
        days=90
    )
    result = evaluation.evaluate_models_holdout(spark, sample_dir).toPandas()
    report = (
        read_published_table(spark, f"{output_dir}/holdout-report")
        .toPandas()
        .set_index("metric")
    )
    for metric in METRICS:
        rows = result[result["metric"] == metric].set_index("video_id")
        labels = np.log1p(videos[metric])
        assert rows["actual_log"].to_dict() == pytest.approx(
            labels[is_holdout].dropna().to_dict()
        )
        assert list(rows["baseline_log"].unique()) == pytest.approx(
            [labels[~is_holdout].mean()]
        )
        assert report.loc[metric, "rmse"] == pytest.approx(
            rms(rows["predicted_log"] - rows["actual_log"])
        )
        assert report.loc[metric, "rmse"] <= 0.75 * report.loc[metric, "baseline_rmse"]


def test_tuning_saves_best_model_with_reported_rmse(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, "video_history")
    trials = records(
        tuning.tune_hyperparameters(history, str(tmp_path), depths=(2, 5), sizes=(2, 6))
    )
    (best,) = (row for row in trials if row["is_best"])
    assert len(trials) == 4 and best["rmse"] == min(row["rmse"] for row in trials)
    model_dir = Path(VersionedFolder(spark, str(tmp_path)).location())
    settings = json.loads((model_dir / "settings.json").read_text())
    assert (settings["n_trees"], settings["max_depth"]) == (
        best["n_trees"],
        best["max_depth"],
    )
    scored_df = PipelineModel.load(str(model_dir / "views")).transform(
        evaluation.split_train_holdout(history)[1]
    )
    assert scored_df.agg(
        F.expr("sqrt(avg(pow(prediction - log1p(views), 2)))")
    ).first()[0] == pytest.approx(best["rmse"])


def test_dashboard_panels_apply_filter(index):
    videos = index.toPandas()
    days = pd.to_datetime(videos["published_at"], format="ISO8601", utc=True).dt.date
    first_day = sorted(days)[len(days) // 2]
    filtered = videos[
        (days >= first_day)
        & (videos["music_track"] > 0)
        & (videos["total_subscribers"] >= 500)
    ]
    dashboard_filter = DashboardFilter(
        first_day=first_day, music_categories=[1, 2], min_subscribers=500
    )
    panels = aggregate_panels(index, dashboard_filter).toPandas()
    totals = (
        panels[panels["position"].isna()]
        .groupby("panel")[["n_uploads", "predicted_likes_music_top"]]
        .sum()
    )
    assert (
        totals.to_numpy().tolist()
        == [[len(filtered), filtered["predicted_likes_music_top"].sum()]] * 6
    )
    for panel, column in {
        "top_channels": "channel_id",
        "top_videos": "video_id",
    }.items():
        top_rows = panels[panels["panel"] == panel].sort_values("position")
        most_viewed = (
            filtered.groupby(column)["predicted_views_chosen"].sum().nlargest(10)
        )
        assert list(top_rows["bucket"]) == list(most_viewed.index)


def test_saved_panels_cover_entire_index(spark, sample_dir, index):
    panels = saved_dashboard_panels(spark, sample_dir).toPandas()
    totals = panels[panels["position"].isna()].groupby("panel")["n_uploads"].sum()
    assert list(totals) == [run_sql_definition("uploads", sample_dir).num_rows] * 6


def test_tuning_evaluates_full_parameter_grid_on_holdout(spark, sample_dir):
    trials = records(tuning.tune_views_model(spark, sample_dir))
    assert sorted((row["max_depth"], row["n_trees"]) for row in trials) == sorted(
        product(tuning.DEPTHS, tuning.SIZES)
    )
    (best,) = (row for row in trials if row["is_best"])
    assert (
        best["rmse"]
        == min(row["rmse"] for row in trials)
        <= 0.75 * best["baseline_rmse"]
    )


def test_batch_and_streaming_pipelines_index_same_shorts(
    spark, sample_dir, walk_trees, output_dir
):
    # Save the models up front so both pipelines skip their training stage.
    for folder in ("stages", "live-stages"):
        ModelStore(spark, f"{output_dir}/{folder}/models").save(
            load_saved_models(spark, sample_dir)
        )
    batch = responses_to_index(spark, sample_dir)
    live = landed_files_to_live_index(spark, sample_dir)
    assert_same_rows(
        live.where("state = 'indexed' AND n_events = 1").select(*batch.columns), batch
    )
    assert_same_rows(
        live.where("n_events != 1").select("video_id", "state"),
        run_sql_definition("waiting_videos", sample_dir),
    )

    passthrough_df = batch.select(
        *batch.columns[:5], F.col("music_track_title").alias("track_title")
    )
    assert_same_rows(
        passthrough_df,
        run_sql_definition("collect_new_shorts", sample_dir).select(
            passthrough_df.columns
        ),
    )
    result = batch.toPandas()
    days = pd.to_datetime(result["published_at"]).dt
    features = result.assign(
        year=days.year, month=days.month, day_of_week=(days.weekday + 1) % 7 + 1
    )
    assert set(result["music_track"]) == set(SCENARIOS)
    for metric in METRICS:
        assert list(result[f"predicted_{metric}_chosen"]) == as_counts(
            walk_trees(metric, features)
        )
