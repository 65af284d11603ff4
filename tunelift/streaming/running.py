"""Start, await and stop the queries of a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelift.session import session_settings

DEFAULT_INTERVAL = "30 seconds"

# The streams accept arbitrarily late data, so their state must be stored on disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningJob:
    """A group of streaming queries that run and fail as a unit. As a context manager, it stops them on exit.

    Queries are ordered from upstream to downstream. ``timers`` are queries triggered by time rather than input data.
    """

    def __init__(
        self, *queries: StreamingQuery, timers: tuple[StreamingQuery, ...] = ()
    ):
        self.queries = queries
        self.timers = timers

    def __add__(self, other: "RunningJob") -> "RunningJob":
        return RunningJob(
            *self.queries, *other.queries, timers=self.timers + other.timers
        )

    def __enter__(self) -> "RunningJob":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        with self:
            running = self.queries + self.timers
            while running:
                running = [query for query in running if not query.awaitTermination(1)]

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries, preserving their checkpoints."""
        for query in self.timers + self.queries:
            query.stop()


def start_chain(
    interval: str | None, *job_starters: Callable[[], RunningJob]
) -> RunningJob:
    """Start jobs that each feed the next. Without an ``interval``, each finishes before the next starts."""
    chain = RunningJob()
    try:
        for start_job in job_starters:
            chain += start_job()
            if interval is None:
                chain.wait()
    except BaseException:
        chain.stop()
        raise
    return chain


def start_timer(
    spark: SparkSession, action: Callable[[], None], checkpoint_dir: str, interval: str
) -> RunningJob:
    """Call ``action`` every ``interval``, whether or not any input arrives."""
    writer = (
        spark.readStream.format("rate")
        .load()
        .writeStream.foreachBatch(lambda *_: action())
    )
    return RunningJob(
        timers=_start_query(spark, writer, checkpoint_dir, interval).queries
    )


def start_appending(
    stream: DataFrame, job_dir: str, table: str, interval: str | None
) -> RunningJob:
    """Append a stream to the Parquet table ``<job_dir>/<table>`` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", f"{job_dir}/{table}")
    return _start_query(
        stream.sparkSession, writer, f"{job_dir}/checkpoint-{table}", interval
    )


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    job_dir: str,
    interval: str | None,
    checkpoint: str = "checkpoint",
) -> RunningJob:
    """Call ``handle`` with each micro-batch's new or updated rows and its batch ID.

    A stateful stream disables adaptive query execution in its own session. Each batch is therefore
    unioned onto an empty DataFrame from the application's session, where joins can split skewed partitions.
    """
    empty_df = stream.sparkSession.createDataFrame([], stream.schema).limit(0)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: handle(empty_df.union(batch), batch_id)
    )
    return _start_query(
        stream.sparkSession, writer, f"{job_dir}/{checkpoint}", interval
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> RunningJob:
    """Start a query that triggers every ``interval`` or, if it is None, processes the available input and stops."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONFIG.items()
        },
    ):
        return RunningJob(
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
