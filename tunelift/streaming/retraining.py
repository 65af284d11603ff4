"""Retrain models as observed counts arrive and switch the scoring stream to the best-performing ones."""

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import null_if_negative
from tunelift.functions.times import (
    MICROS_PER_HOUR,
    timestamp_from_micros,
    parse_timestamp,
)
from tunelift.jobs.chart_snapshot import publish_snapshot
from tunelift.jobs.training_table import (
    merge_measured_uploads,
    open_training_table,
    start_training_table,
)
from tunelift.models.boosting import TreeSettings
from tunelift.models.metric_models import MetricModels, ModelStore, predicted_log
from tunelift.models.training import load_saved_models
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import last_per_key
from tunelift.records.history import get_valid_rows
from tunelift.records.readings import READING_COUNTS, is_settled
from tunelift.session import run_concurrently
from tunelift.sources.tables import TableFiles, read_table, read_tables, stream_table
from tunelift.storage.index import Index, open_index
from tunelift.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tunelift.storage.workspace import IntermediateTables, output_path
from tunelift.streaming.running import RunningJob, start_batches
from tunelift.streaming.scoring import start_scoring

VALIDATION_HOURS = 7 * 24

_READING_ORDER = ["read_at", "reading_id"]
_TRIAL_SCHEMA = """
    trial_no bigint, candidate string, n_validation bigint, is_chosen boolean, model_version int,
    rmse_views double, rmse_likes double, rmse_comments double
"""


class ModelTrials:
    """Run and log champion/challenger trials. Each result is persisted before it is applied."""

    def __init__(self, store: ModelStore, job_dir: str):
        self._store = store
        self._challengers = ModelStore(store.spark, f"{job_dir}/challengers")
        self.record = open_trials(store.spark, job_dir)
        if not self.record.exists():
            self.record.upsert(self._as_rows([], None).limit(0))

    def last_winner(self) -> Row | None:
        """Return the latest trial's chosen candidate, with ``learned_until`` in epoch microseconds."""
        chosen = (
            self.record.read()
            .filter("is_chosen")
            .withColumn("learned_until", F.unix_micros("learned_until"))
        )
        return chosen.orderBy(F.desc("trial_no")).first()

    def hold(
        self,
        trial_no: int,
        challenger: MetricModels | None,
        validation: DataFrame,
        training_cutoff: int | None = None,
    ) -> None:
        """Record whether the serving, previous or challenger models have the lowest mean RMSE. Serving wins ties."""
        serving_version = self._store.version()
        versions = {"serving": serving_version} | (
            {"previous": serving_version - 1} if serving_version > 1 else {}
        )
        candidates = {
            name: self._store.load(version) for name, version in versions.items()
        }
        candidates |= {"challenger": challenger} if challenger else {}
        errors = {
            name: _compute_rmse(models, validation)
            for name, models in candidates.items()
        }
        best = min(
            errors,
            key=lambda name: fmean(
                error for error in errors[name] if error is not None
            ),
        )
        if best != "serving":
            versions[best] = serving_version + 1
        if best == "challenger":
            self._challengers.save(challenger)
        n_validation = validation.count()
        rows = [
            (
                trial_no,
                name,
                n_validation,
                name == best,
                versions.get(name),
                *errors[name],
            )
            for name in candidates
        ]
        self.record.upsert(self._as_rows(rows, training_cutoff))

    def carry_out(self) -> None:
        """Apply the latest trial's promotion or rollback, unless it has already been applied."""
        winner = self.last_winner()
        if winner is None or winner["model_version"] <= self._store.version():
            return
        if winner["candidate"] == "challenger":
            self._store.save(self._challengers.load())
        else:
            self._store.restore(winner["model_version"] - 2)

    def _as_rows(self, rows: list[tuple], training_cutoff: int | None) -> DataFrame:
        df = self._store.spark.createDataFrame(rows, _TRIAL_SCHEMA).coalesce(1)
        return df.withColumn("learned_until", timestamp_from_micros(training_cutoff))


def _compute_rmse(models: MetricModels, validation: DataFrame) -> list[float | None]:
    errors = (
        predicted_log(metric) - F.log1p(null_if_negative(column))
        for metric, column in READING_COUNTS.items()
    )
    return list(
        models.with_forecast(validation)
        .agg(*(F.sqrt(F.avg(error * error)) for error in errors))
        .first()
    )


def open_trials(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the trials table: one row per trial and candidate, with its RMSEs and, if saved, its model version."""
    return KeyedTable(spark, f"{job_dir}/trials", ["trial_no", "candidate"])


def start_retraining(
    video_stats: DataFrame,
    index: Index,
    training_table: KeyedTable,
    store: ModelStore,
    job_dir: str,
    interval: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> RunningJob:
    """For each batch of readings, merge uploads with settled counts into the training table and run a trial.

    The last week of settled uploads is held out as the validation set. Newly promoted models are
    re-evaluated in the next trial, which has no challenger and either confirms them or rolls them
    back. A scoring stream that reads ``store`` uses the winner starting with its next batch.
    """
    spark = video_stats.sparkSession
    trials = ModelTrials(store, job_dir)
    settled = KeyedTable(
        spark,
        f"{job_dir}/settled",
        ["published_at", "video_id"],
        newest_by=_READING_ORDER,
    )
    unindexed = KeyedTable(spark, f"{job_dir}/unindexed", ["video_id"])

    def retrain(batch: DataFrame, batch_id: int) -> None:
        winner = trials.last_winner()
        with IntermediateTables() as staging:
            # Buffer early readings until their video is indexed.
            pending = unindexed.read() if unindexed.exists() else batch.limit(0)
            latest = staging.write(
                last_per_key(batch.unionByName(pending), ["video_id"], _READING_ORDER)
            )
            videos = latest.limit(0)
            if index.exists():
                videos = staging.write(_read_indexed_videos(index, latest))
                updates = videos.join(latest, "video_id").filter(is_settled())
                if (
                    not (winner and winner["trial_no"] > batch_id)
                    and not updates.isEmpty()
                ):
                    settled.upsert(updates, batch_id)
                    train_and_evaluate(updates, winner, batch_id + 1)
            trials.carry_out()
            matched = pending.join(videos, "video_id", "left_semi").withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            )
            unmatched = (
                latest.join(videos, "video_id", "left_anti")
                .subtract(pending)
                .withColumn(TOMBSTONE_COLUMN, F.lit(False))
            )
            unindexed.upsert(unmatched.unionByName(matched), batch_id)

    def train_and_evaluate(
        updates: DataFrame, winner: Row | None, trial_no: int
    ) -> None:
        published_at = F.col("published_at")
        cutoff = (
            updates.agg(F.max(F.unix_micros(published_at))).first()[0]
            - VALIDATION_HOURS * MICROS_PER_HOUR
        )
        previous_cutoff = winner["learned_until"] if winner else cutoff
        cutoff = max(cutoff, previous_cutoff)
        recent = settled.read().filter(
            published_at > timestamp_from_micros(previous_cutoff)
        )
        refreshed = settled.read(lambda df: df.join(updates, settled.key, "left_semi"))
        training_updates = recent.unionByName(refreshed).filter(
            published_at <= timestamp_from_micros(cutoff)
        )
        merge_measured_uploads(
            training_table, last_per_key(training_updates, ["video_id"], _READING_ORDER)
        )

        validation = recent.filter(published_at > timestamp_from_micros(cutoff))
        training = get_valid_rows(training_table.read()).join(
            validation, "video_id", "left_anti"
        )
        just_promoted = winner and winner["candidate"] == "challenger"
        trials.hold(
            trial_no,
            None if just_promoted else MetricModels.fit(training, settings),
            validation,
            cutoff,
        )

    readings = video_stats.filter("view_count >= 0").select(
        "video_id", *_READING_ORDER, *READING_COUNTS.values()
    )
    return start_batches(readings, retrain, job_dir, interval)


def _read_indexed_videos(index: Index, videos: DataFrame) -> DataFrame:
    """Read the given videos from the index as classified uploads, without the prediction columns."""
    indexed = index.read(lambda df: df.join(videos, "video_id", "left_semi"))
    uploads = indexed.drop(
        *(name for name in indexed.columns if name.startswith("predicted_"))
    )
    return uploads.withColumnRenamed("published_at", "published_text").withColumns(
        {
            "published_at": parse_timestamp("published_text"),
            "music_category": F.col("music_track"),
        }
    )


@report
def retrain_and_swap_models(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 2,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Retrain alongside a running scoring stream as counts arrive, and promote or roll back its models.

    Returns each trial's candidates, with the number of indexed videos scored by each model version.
    """
    job_dir = output_path(spark, "retraining")
    snapshot_dir = f"{job_dir}/snapshot"
    index = open_index(spark, f"{job_dir}/index")
    store = ModelStore(spark, f"{job_dir}/models")
    training_table = open_training_table(spark, f"{job_dir}/training")
    run_concurrently(
        spark,
        partial(
            publish_snapshot,
            *read_tables(spark, data_dir, "chart_entries", "markets"),
            snapshot_dir,
        ),
        partial(
            start_training_table,
            training_table,
            read_table(spark, data_dir, "video_history"),
        ),
        lambda: store.version() or store.save(load_saved_models(spark, data_dir)),
    )

    events = stream_table(spark, data_dir, "upload_events")
    video_stats = TableFiles(
        spark, data_dir, "video_stats", n_batches, f"{job_dir}/counts"
    ).stream()
    with start_scoring(
        events, snapshot_dir, store, index, f"{job_dir}/scoring", "1 second"
    ) as scoring_job:
        scoring_job.catch_up()
        start_retraining(
            video_stats, index, training_table, store, job_dir, settings=settings
        ).wait()
        scoring_job.catch_up()

    scored_counts = (
        index.read().groupBy("model_version").agg(F.count("*").alias("n_scored"))
    )
    return lookup(
        open_trials(spark, job_dir).read(), scored_counts, ["model_version"], "left"
    ).fillna(0, ["n_scored"])
