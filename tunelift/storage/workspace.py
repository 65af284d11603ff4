"""Intermediate results kept on the cluster's shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tunelift.storage import folders

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
OUTPUT_FOLDER_CONFIG_KEY = "spark.tunelift.outputDir"

_workspaces: dict[str, str] = {}
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
    )


def open_workspace(spark: SparkSession) -> str:
    """Get or create this application's workspace on shared storage, setting the checkpoint directory if unset."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId not in _workspaces:
            workspace = folders.make_temporary_folder(spark, shared_folder(spark))
            if context.getCheckpointDir() is None:
                context.setCheckpointDir(f"{workspace}/checkpoints")
            _workspaces[context.applicationId] = workspace
        return _workspaces[context.applicationId]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the workspace."""
    return f"{open_workspace(spark)}/{label}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, label: str) -> str:
    """Return the path for a report's side outputs, such as quarantined records or streaming checkpoints.

    Uses ``spark.tunelift.outputDir`` if set, so the next run can resume. Otherwise falls back to a scratch path.
    """
    output_dir = spark.conf.get(OUTPUT_FOLDER_CONFIG_KEY, None)
    return f"{output_dir}/{label}" if output_dir else scratch_path(spark, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    open_workspace(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Write a DataFrame as a Parquet table and read it back.

    Unlike a checkpoint, a table has accurate size statistics, so Spark broadcasts it exactly when it is small
    enough. Iterative jobs need this because their size estimates would otherwise multiply with every iteration.
    """
    return _materialize_to_parquet(rows, open_workspace(rows.sparkSession))


class IntermediateTables:
    """A context manager for the intermediate tables of a loop or batch. Deletes any remaining tables on exit.

    If ``keep`` is set, only that many recent tables are retained, so iterations must not read older ones.
    """

    def __init__(self, keep: int | None = None):
        self._keep = keep
        self._folders: deque[ExitStack] = deque()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._shrink_to(0)

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is not needed after the context exits. See ``materialized``."""
        spark = rows.sparkSession
        self._folders.append(cleanup_stack := ExitStack())
        materialized_df = _materialize_to_parquet(
            rows,
            cleanup_stack.enter_context(
                folders.temporary_folder(spark, open_workspace(spark))
            ),
        )
        if self._keep is not None:
            self._shrink_to(self._keep)
        return materialized_df

    def _shrink_to(self, max_tables: int) -> None:
        while len(self._folders) > max_tables:
            self._folders.popleft().close()


def _materialize_to_parquet(rows: DataFrame, parent_dir: str) -> DataFrame:
    path = f"{parent_dir}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
