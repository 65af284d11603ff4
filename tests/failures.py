"""Simulated worker failures for testing job recovery."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_machines(spark: SparkSession, pause: float = 0.3) -> Iterator[None]:
    """Repeatedly notify the scheduler that the worker holding all shuffle output was lost.

    Running tasks then hit fetch failures, and upstream stages are recomputed. Spark limits stage
    attempts, so each job is disrupted at most once. Fails on exit if no job was disrupted.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    disrupted_job_ids = set()
    scala_context = sc._jsc.sc()
    host = scala_context.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        while not stop_event.wait(0.02):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and disrupted_job_ids.isdisjoint(active_job_ids):
                disrupted_job_ids.update(active_job_ids)
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
                stop_event.wait(pause)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert disrupted_job_ids
