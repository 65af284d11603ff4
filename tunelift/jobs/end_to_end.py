"""Single entry point for the end-to-end pipeline. Each stage reads the previous stage's output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.jobs.chart_snapshot import publish_snapshot
from tunelift.jobs.collector import collect_shorts, read_logged_video_ids
from tunelift.models.boosting import TreeSettings
from tunelift.models.metric_models import ModelStore
from tunelift.models.training import train_models
from tunelift.records.history import METRICS
from tunelift.records.responses import Responses
from tunelift.session import run_concurrently
from tunelift.sources.tables import read_table, read_tables, stream_table
from tunelift.sources.topics import FolderTopic
from tunelift.storage.index import open_index
from tunelift.storage.versions import VersionedFolder
from tunelift.storage.workspace import output_path
from tunelift.streaming.collector import (
    MUSIC_TIMEOUT_SECONDS,
    read_waiting,
    start_event_collector,
)
from tunelift.streaming.relay import start_log_relay
from tunelift.streaming.running import DEFAULT_INTERVAL, RunningJob, start_chain
from tunelift.streaming.scoring import start_scoring

# A function that publishes a snapshot to the given folder, or the path of an existing snapshot.
ChartSource = Callable[[str], object] | str

_SUMMARY_COLUMNS = [
    "channel_id",
    "title",
    "published_at",
    "total_subscribers",
    "music_track_title",
    "music_track",
    *(f"predicted_{metric}_chosen" for metric in METRICS),
]


class System:
    """Orchestrates the pipeline stages under one output folder. Reusing the folder resumes each stage.

    The chart and the models are built only if missing; the ``chart`` and ``train`` jobs refresh them.
    If a stage fails, its error is raised before downstream stages start.
    """

    def __init__(
        self,
        spark: SparkSession,
        chart: ChartSource,
        read_history: Callable[[], DataFrame],
        output_dir: str,
        settings: TreeSettings = TreeSettings(),
    ):
        self._spark = spark
        self._chart = chart
        self._read_history = read_history
        self._settings = settings
        self._output_dir = output_dir
        self.snapshot = chart if isinstance(chart, str) else f"{output_dir}/snapshot"
        self.models = ModelStore(spark, f"{output_dir}/models")
        self.collector_dir = f"{output_dir}/collector"
        self.event_dir = f"{output_dir}/events"
        self.topic = FolderTopic(f"{output_dir}/topic")
        self.index = open_index(spark, f"{output_dir}/index")

    @classmethod
    def over_tables(
        cls, spark: SparkSession, data_dir: str, output_dir: str
    ) -> "System":
        """Create a pipeline that reads its chart and training data from the input tables."""
        chart = partial(
            publish_snapshot, *read_tables(spark, data_dir, "chart_entries", "markets")
        )
        return cls(
            spark,
            chart,
            partial(read_table, spark, data_dir, "video_history"),
            output_dir,
        )

    def run_batch(self, responses: Responses) -> None:
        """Process stored responses into the index in a single batch run."""
        self._prepare(
            partial(
                collect_shorts,
                responses,
                self.event_dir,
                f"{self._output_dir}/rejects/responses",
            )
        )
        start_chain(
            None, partial(self._start_relay, None), partial(self._start_scoring, None)
        )
        self.index.compact()

    def start(
        self,
        responses: Responses,
        interval: str | None = DEFAULT_INTERVAL,
        patience: int = MUSIC_TIMEOUT_SECONDS,
    ) -> RunningJob:
        """Start the streaming collector, relay and scorer. Without an interval, stop once available input is processed."""
        self._prepare()
        start_collector = partial(
            start_event_collector,
            responses,
            self.event_dir,
            self.collector_dir,
            interval,
            patience,
        )
        start_relay = partial(self._start_relay, interval)
        start_scorer = partial(self._start_scoring, interval)
        return start_chain(interval, start_collector, start_relay, start_scorer)

    def _prepare(self, *extra_tasks: Callable[[], object]) -> None:
        run_concurrently(self._spark, self._publish_chart, self._train, *extra_tasks)

    def _publish_chart(self) -> None:
        if (
            callable(self._chart)
            and not VersionedFolder(self._spark, self.snapshot).version()
        ):
            self._chart(self.snapshot)

    def _train(self) -> None:
        if not self.models.version():
            train_models(
                self._read_history(),
                self.models,
                f"{self._output_dir}/rejects/training",
                self._settings,
            )

    def _start_relay(self, interval: str | None) -> RunningJob:
        return start_log_relay(
            self._spark,
            self.event_dir,
            self.topic,
            f"{self._output_dir}/relay",
            interval,
        )

    def _start_scoring(self, interval: str | None) -> RunningJob:
        job_dir = f"{self._output_dir}/scoring"
        messages = self.topic.subscribe(self._spark, job_dir)
        return start_scoring(
            messages, self.snapshot, self.models, self.index, job_dir, interval
        )


@report
def responses_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the landed responses to the index of scored shorts."""
    pipeline = System.over_tables(spark, data_dir, output_path(spark, "stages"))
    pipeline.run_batch(Responses(*read_tables(spark, data_dir, *Responses._fields)))
    return pipeline.index.read().select("video_id", *_SUMMARY_COLUMNS)


@report
def landed_files_to_live_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses through every stage, and list the videos that are indexed or still pending."""
    pipeline = System.over_tables(spark, data_dir, output_path(spark, "live-stages"))
    pipeline.start(
        Responses(*(stream_table(spark, data_dir, name) for name in Responses._fields)),
        None,
    ).wait()
    indexed = pipeline.index.read().select(
        "video_id", F.lit("indexed").alias("state"), *_SUMMARY_COLUMNS
    )
    pending = read_waiting(spark, pipeline.collector_dir).join(
        indexed, "video_id", "left_anti"
    )
    event_counts = (
        read_logged_video_ids(spark, pipeline.event_dir)
        .groupBy("video_id")
        .agg(F.count("*").alias("n_events"))
    )
    videos = indexed.unionByName(pending, allowMissingColumns=True).join(
        event_counts, "video_id", "left"
    )
    return videos.fillna(0, "n_events").select(
        "video_id", "state", "n_events", *_SUMMARY_COLUMNS
    )
