"""Spark session helpers and the default configuration that the jobs are tuned for."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps stored as INT64 get min/max statistics, which let scans skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Some streams checkpoint every micro-batch, so let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "tunelift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under spark-submit; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # In local mode, the default of 200 shuffle partitions would give every stream 200 state stores.
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY, None) is None
    ):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_CONFIG_KEY, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
