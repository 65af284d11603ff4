"""Upserts on plain Parquet."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelift.operators.ranking import last_per_key
from tunelift.storage import folders
from tunelift.storage.batches import batch_name, drain_batch
from tunelift.storage.versions import CommitLog

TOMBSTONE_COLUMN = "_deleted"
_COMMIT_COLUMN = "_commit"

ScanFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    An upsert writes only its own rows, as a new part, so its cost does not grow with the table.
    Reads return the latest row per key, ordered by ``newest_by`` and then by commit. Filters on key
    columns are pushed down to the Parquet scan, and files are sorted by key, so a leading timestamp
    key enables data skipping by time range. When there are more than ``max_parts`` parts, the small
    recent ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.max_parts = max_parts
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.last_number() > 0

    def read(self, scan_filter: ScanFilter | None = None) -> DataFrame:
        """Read the current snapshot. Later upserts do not affect the returned DataFrame.

        ``scan_filter`` is applied before the deduplication shuffle, so it must filter only on key columns.
        """
        manifest = self._log.read()
        return (
            self._winners(manifest["schema"], manifest["parts"], scan_filter)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN, _COMMIT_COLUMN)
        )

    def read_with(self, pending_df: DataFrame, scan_filter: ScanFilter) -> DataFrame:
        """Read the table as if ``pending_df`` had been upserted, without reading those rows back from storage."""
        version = self._log.last_number()
        updates_df = pending_df.withColumns(
            {
                TOMBSTONE_COLUMN: F.lit(False),
                _COMMIT_COLUMN: F.lit(version + 1).cast("bigint"),
            }
        )
        paths = [
            f"{self.path}/{part['folder']}" for part in self._log.read(version)["parts"]
        ]
        df = scan_filter(
            self.spark.read.schema(updates_df.schema)
            .parquet(*paths)
            .unionByName(updates_df)
        )
        return (
            last_per_key(df, self.key, [*self.newest_by, _COMMIT_COLUMN])
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN, _COMMIT_COLUMN)
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows, at most one per key. A row with ``_deleted`` set to true deletes its key.

        Streaming writers pass ``batch_id`` for idempotency: replaying the last batch is a no-op.
        """
        version = self._log.last_number()
        manifest = (
            self._log.read(version) if version else {"parts": [], "last_batch": None}
        )
        batch_key = None if batch_id is None else batch_name(self.spark, batch_id)
        if batch_key and batch_key == manifest["last_batch"]:
            drain_batch(df)
            return
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        df = df.withColumns(
            {
                TOMBSTONE_COLUMN: is_deleted,
                _COMMIT_COLUMN: F.lit(version + 1).cast("bigint"),
            }
        )
        schema = df.schema.json()
        parts = [*manifest["parts"], self._write_part(df)]
        if len(parts) > self.max_parts:
            parts = self._merge_from(_find_compaction_start(parts), schema, parts)
        self._log.write(
            version + 1,
            {
                "schema": schema,
                "parts": parts,
                "last_batch": batch_key or manifest["last_batch"],
            },
        )

    def compact(self) -> None:
        """Compact all parts into one so that reads need no deduplication."""
        version = self._log.last_number()
        manifest = self._log.read(version)
        if len(manifest["parts"]) > 1:
            self._log.write(
                version + 1,
                {
                    **manifest,
                    "parts": self._merge_from(0, manifest["schema"], manifest["parts"]),
                },
            )

    def unused_folders(self) -> list[str]:
        """List parts that were compacted away or never committed, for the storage retention policy to expire."""
        referenced_folders = {part["folder"] for part in self._log.read()["parts"]}
        names = folders.list_child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("part-") and name not in referenced_folders
        ]

    def _winners(
        self, schema: str, parts: list[dict], scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
        df = reader.parquet(*(f"{self.path}/{part['folder']}" for part in parts))
        df = scan_filter(df) if scan_filter else df
        return (
            df
            if len(parts) == 1
            else last_per_key(df, self.key, [*self.newest_by, _COMMIT_COLUMN])
        )

    def _merge_from(self, start: int, schema: str, parts: list[dict]) -> list[dict]:
        return [*parts[:start], self._write_part(self._winners(schema, parts[start:]))]

    def _write_part(self, df: DataFrame) -> dict:
        folder = f"part-{uuid.uuid4().hex}"
        df.sortWithinPartitions(*self.key).write.parquet(f"{self.path}/{folder}")
        return {
            "folder": folder,
            "bytes": folders.size_in_bytes(self.spark, f"{self.path}/{folder}"),
        }


def _find_compaction_start(parts: list[dict]) -> int:
    """Find the oldest part no larger than all later parts combined, so that large parts are rarely rewritten."""
    sizes = [part["bytes"] for part in parts]
    return next(
        (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
