"""Commands for the pipeline stages, from raw file ingestion to the index of scored uploads."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tunelift.commands.addresses import (
    history_at,
    index_at,
    open_response_streams,
    open_topic,
)
from tunelift.jobs.chart_snapshot import publish_snapshot, refresh_from_csv
from tunelift.jobs.collector import collect_shorts
from tunelift.jobs.end_to_end import System
from tunelift.models.boosting import TreeSettings
from tunelift.models.metric_models import ModelStore
from tunelift.models.training import show_preview, train_models
from tunelift.records.charts import DEFAULT_MARKETS
from tunelift.records.responses import Responses
from tunelift.sources.files import read_responses
from tunelift.sources.tables import read_tables, table_path
from tunelift.streaming.collector import MUSIC_TIMEOUT_SECONDS
from tunelift.streaming.relay import start_log_relay
from tunelift.streaming.running import DEFAULT_INTERVAL
from tunelift.streaming.scoring import start_scoring


def run_all(
    spark: SparkSession,
    job: str,
    data: str | None = None,
    responses: str | None = None,
    history: str | None = None,
    csv: str | None = None,
    snapshot: str | None = None,
    countries: Collection[str] = DEFAULT_MARKETS,
    trees: int = TreeSettings.n_trees,
    patience: int = MUSIC_TIMEOUT_SECONDS,
    every: str | None = DEFAULT_INTERVAL,
) -> None:
    """Build the chart snapshot and models if needed, then continuously collect, relay and score into <job>/index.

    Any input without an explicit path falls back to the tables in ``data``.
    """
    if not data and not (responses and history and (csv or snapshot)):
        raise ValueError(
            "name --data, or else --responses, --history and one of --csv and --snapshot"
        )
    if snapshot:
        chart_source = snapshot
    elif csv:
        chart_source = partial(
            refresh_from_csv, spark, csv, countries, rejects_dir=f"{job}/rejects/chart"
        )
    else:
        chart_source = partial(
            publish_snapshot, *read_tables(spark, data, "chart_entries", "markets")
        )
    read_history = partial(
        history_at, spark, history or table_path(data, "video_history")
    )
    system = System(spark, chart_source, read_history, job, TreeSettings(trees))
    system.start(
        open_response_streams(spark, responses or data), every, patience
    ).wait()


def chart(
    spark: SparkSession,
    csv: str,
    snapshot: str,
    rejects: str,
    countries: Collection[str] = DEFAULT_MARKETS,
    today: date | None = None,
) -> None:
    """Rebuild the chart snapshot from downloaded CSV files."""
    refresh_from_csv(spark, csv, countries, snapshot, rejects, today)


def train(
    spark: SparkSession,
    history: str,
    models: str,
    rejects: str,
    trees: int = TreeSettings.n_trees,
) -> None:
    """Train the views, likes and comments models, save them as the current version and show sample predictions."""
    video_history = history_at(spark, history)
    store = ModelStore(spark, models)
    show_preview(
        video_history,
        store.load(train_models(video_history, store, rejects, TreeSettings(trees))),
    )


def collect(spark: SparkSession, responses: str, events: str, rejects: str) -> None:
    """Append an event to the events directory for each new short in the raw responses."""
    collect_shorts(
        Responses(
            *(read_responses(spark, responses, name) for name in Responses._fields)
        ),
        events,
        rejects,
    )


def relay(
    spark: SparkSession,
    events: str,
    topic: str,
    job: str,
    every: str | None = DEFAULT_INTERVAL,
    echo: bool = False,
) -> None:
    """Tail the event log, strip the log shipper's envelope and forward each event to the topic."""
    start_log_relay(spark, events, open_topic(topic), job, every, echo).wait()


def score(
    spark: SparkSession,
    topic: str,
    snapshot: str,
    models: str,
    index: str,
    job: str,
    start: str = "earliest",
    every: str | None = DEFAULT_INTERVAL,
) -> None:
    """Classify and score events from the topic and write them to the index."""
    messages = open_topic(topic).subscribe(spark, job, start)
    start_scoring(
        messages,
        snapshot,
        ModelStore(spark, models),
        index_at(spark, index),
        job,
        every,
    ).wait()


COMMANDS = (run_all, chart, train, collect, relay, score)
