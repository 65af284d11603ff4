"""Versioned outputs that are replaced atomically, so readers never see a partial write."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelift.storage import folders


class CommitLog:
    """A single-writer log of JSON commits numbered from 1. The latest commit determines what readers see."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _note_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _is_free(self, version: int) -> bool:
        return not folders.exists(self.spark, self._note_path(version))

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses binary search because streaming logs get long."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def read(self, version: int | None = None) -> dict:
        """Read the commit metadata for a version, defaulting to the latest."""
        version = self.last_number() if version is None else version
        if self._is_free(version):
            raise FileNotFoundError(f"{self.path} has no version {version or 'yet'}")
        return folders.read_json_file(self.spark, self._note_path(version))

    def write(self, version: int, metadata: dict) -> None:
        """Write a commit. Fails if another writer has already committed this version."""
        folders.create_json_file(self.spark, self._note_path(version), metadata)


class VersionedFolder:
    """A versioned output directory. The latest version is current, and older versions are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return self._log.last_number()

    def location(self, version: int | None = None) -> str:
        """Return the directory of a version, defaulting to the current one. Its files are immutable."""
        return f"{self.path}/{self._log.read(version)['folder']}"

    def publish(self, write_fn: Callable[[str], object]) -> int:
        """Call ``write_fn`` with a new directory path and commit it. If the write fails, nothing is committed."""
        version = self.version() + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{folder}")
        self._log.write(version, {"folder": folder})
        return version

    def restore(self, version: int) -> int:
        """Roll back to an earlier version by committing it under a new version number."""
        new_version = self.version() + 1
        self._log.write(new_version, self._log.read(version))
        return new_version


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table published at ``path`` and return the stored rows."""
    folder = VersionedFolder(rows.sparkSession, path)
    version = folder.publish(rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.location(version))


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``publish_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).location())
