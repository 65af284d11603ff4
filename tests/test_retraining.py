"""Test model promotion, rejection and rollback using small tree ensembles."""

import pytest

from tests.comparison import run_sql_definition, records
from tests.deliveries import NUM_BATCHES, IncrementalSource, delete_checkpoint_commit
from tunelift.jobs.chart_snapshot import publish_snapshot
from tunelift.models.boosting import TreeSettings
from tunelift.models.metric_models import MetricModels, ModelStore, predicted_count
from tunelift.models.training import MODEL_DIR_CONFIG_KEY
from tunelift.records.history import get_valid_rows
from tunelift.records.readings import READING_COUNTS
from tunelift.session import session_settings
from tunelift.sources.tables import read_table, read_tables
from tunelift.storage.index import open_index
from tunelift.streaming.retraining import ModelTrials, retrain_and_swap_models
from tunelift.streaming.scoring import start_scoring

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return get_valid_rows(read_table(spark, sample_dir, "video_history"))


@pytest.fixture(scope="module")
def poor(rows):
    return MetricModels.fit(rows, TreeSettings(n_trees=1, max_depth=1))


def test_running_scorer_picks_up_promotion_and_rollback(
    spark, sample_dir, rows, poor, tmp_path
):
    better_models = MetricModels.fit(rows, SMALL_TREE_SETTINGS)
    store = ModelStore(spark, f"{tmp_path}/models")
    trials = ModelTrials(store, str(tmp_path))
    inbox = IncrementalSource(spark, sample_dir, tmp_path)
    observed_df = rows.withColumnsRenamed(READING_COUNTS)
    # Use the underfit models' predictions as labels so that they win the trial.
    synthetic_labels = {
        count_col: predicted_count(metric)
        for metric, count_col in READING_COUNTS.items()
    }
    synthetic_df = (
        poor.with_forecast(rows).withColumns(synthetic_labels).drop("forecast")
    )
    trial_inputs = [
        (poor, observed_df),
        (better_models, observed_df),
        (None, synthetic_df),
    ]

    store.save(poor)
    publish_snapshot(
        *read_tables(spark, sample_dir, "chart_entries", "markets"),
        f"{tmp_path}/snapshot",
    )
    events = inbox.stream("upload_events")
    index = open_index(spark, f"{tmp_path}/index")
    winners = []
    with start_scoring(
        events, f"{tmp_path}/snapshot", store, index, inbox.job_dir, "0 seconds"
    ) as scoring_job:
        for batch_id, (challenger, validation_df) in enumerate(trial_inputs):
            trials.hold(batch_id + 1, challenger, validation_df)
            for _ in range(2):
                trials.carry_out()
            winners.append((trials.last_winner()["candidate"], store.version()))
            inbox.deliver(batch_id)
            scoring_job.catch_up()
    assert winners == [
        ("serving", 1),
        ("challenger", 2),
        ("previous", 3),
    ] and store.location() == store.location(1)
    version_by_event = {
        row["event_no"]: i + 1
        for i in range(NUM_BATCHES)
        for row in records(inbox.piece("upload_events", i))
    }
    assert all(
        row["model_version"] == version_by_event[row["event_no"]]
        for row in records(index.read())
    )


def test_restart_after_trial_crash_promotes_once_and_preserves_history(
    spark, sample_dir, poor, tmp_path, output_dir, monkeypatch
):
    def crash(_):
        raise RuntimeError("made-up crash")

    ModelStore(spark, f"{tmp_path}/first").save(poor)
    with session_settings(spark, {MODEL_DIR_CONFIG_KEY: f"{tmp_path}/first"}):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(ModelTrials, "carry_out", crash)
            retrain_and_swap_models(spark, sample_dir, settings=SMALL_TREE_SETTINGS)
        retrain_and_swap_models(spark, sample_dir, settings=SMALL_TREE_SETTINGS)
        delete_checkpoint_commit(output_dir / "retraining", 1)
        history = records(
            retrain_and_swap_models(spark, sample_dir, settings=SMALL_TREE_SETTINGS)
        )
    assert sorted(
        (row["trial_no"], row["model_version"], row["candidate"], row["is_chosen"])
        for row in history
    ) == [
        (1, 1, "serving", False),
        (1, 2, "challenger", True),
        (2, 1, "previous", False),
        (2, 2, "serving", True),
    ]
    assert ModelStore(spark, f"{output_dir}/retraining/models").version() == 2
    assert (
        max(row["n_scored"] for row in history)
        == run_sql_definition("uploads", sample_dir).num_rows
    )
