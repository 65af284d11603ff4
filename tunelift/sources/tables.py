"""Read the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunelift.sources.schemas import TABLE_SCHEMAS
from tunelift.storage import folders
from tunelift.storage.versions import VersionedFolder

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the beginning, including files added later."""
    return stream_parquet(spark, table_path(data_dir, name), name)


def stream_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream any Parquet file or directory like ``stream_table``, using the schema of ``table_name``."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    # The file source requires a directory or a glob, so wrap a single file's name in braces.
    parent, name = posixpath.split(path)
    source = (
        path
        if folders.is_folder(spark, path)
        else posixpath.join(parent, f"{{{name}}}")
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
    )


class TableFiles:
    """A table's files, prepared for streaming in about ``n_batches`` micro-batches.

    The file source cannot split a file across batches, so a single-file table is first copied to
    ``staging_dir``, range-partitioned by its first column, which increases in arrival order.
    Tables stored as directories are read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        n_batches: int,
        staging_dir: str,
    ):
        self._spark = spark
        self._layout = TABLE_SCHEMAS[name]
        self.folder = table_path(data_dir, name)
        table = read_table(spark, data_dir, name)
        if not folders.is_folder(spark, self.folder):
            staged_copy = VersionedFolder(spark, staging_dir)
            if not staged_copy.version():
                staged_copy.publish(
                    partial(
                        _write_in_order,
                        table.repartitionByRange(n_batches, table.columns[0]),
                    )
                )
            self.folder = staged_copy.location()
        self.names = sorted(
            map(
                posixpath.basename,
                spark.read.schema(self._layout).parquet(self.folder).inputFiles(),
            )
        )
        self._files_per_batch = max(1, -(-len(self.names) // n_batches))

    def stream(self, only: Sequence[str] | None = None) -> DataFrame:
        """Stream all files, including those added later, or just the files named in ``only``."""
        reader = self._spark.readStream.schema(self._layout).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        return reader.parquet(
            self.folder,
            pathGlobFilter=None if only is None else f"{{{','.join(only)}}}",
        )


def _write_in_order(rows: DataFrame, path: str) -> None:
    """Write Parquet files whose modification times follow name order, since the file source reads oldest first."""
    rows.write.parquet(path)
    base_millis = folders.modified_millis(rows.sparkSession, path)
    for offset_seconds, name in enumerate(
        reversed(folders.list_child_names(rows.sparkSession, path))
    ):
        folders.set_modified_millis(
            rows.sparkSession, f"{path}/{name}", base_millis - 1000 * offset_seconds
        )
