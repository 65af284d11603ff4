"""The index of scored uploads, backed by either Elasticsearch or a keyed table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunelift.storage.keyed_table import KeyedTable, ScanFilter

_FORMAT = "org.elasticsearch.spark.sql"


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch alternative to ``KeyedTable``. Requires the elasticsearch-spark connector on the classpath.

    ``key`` is the document ID. An update script skips rows that are older than the stored document by
    ``newest_by``; a version check would raise a conflict instead and fail the batch.
    """

    spark: SparkSession
    name: str
    nodes: str
    port: int = 9200
    key: str = "video_id"
    newest_by: str = "event_no"

    def connection_options(self) -> dict[str, str]:
        """Return the connector options that identify the cluster and index."""
        return {
            "es.nodes": self.nodes,
            "es.port": str(self.port),
            "es.resource": self.name,
        }

    def write_options(self, columns: Sequence[str]) -> dict[str, str]:
        """Return the connector options for a scripted upsert of the given columns."""
        assignments = " ".join(
            f"ctx._source.{name} = params.{name};" for name in columns
        )
        is_older = f"params.{self.newest_by} < ctx._source.{self.newest_by}"
        return {
            **self.connection_options(),
            "es.mapping.id": self.key,
            "es.write.operation": "upsert",
            "es.update.script.inline": f"if ({is_older}) {{ ctx.op = 'noop'; }} else {{ {assignments} }}",
            "es.update.script.params": ",".join(f"{name}:{name}" for name in columns),
            "es.update.retry.on.conflict": "5",
        }

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace one document per row. Writes are idempotent, so a batch can be replayed."""
        df.write.format(_FORMAT).options(**self.write_options(df.columns)).mode(
            "append"
        ).save()

    def exists(self) -> bool:
        """Return whether the index contains any documents."""
        return not self.read().isEmpty()

    def read(self, scan_filter: ScanFilter | None = None) -> DataFrame:
        """Read the documents as a DataFrame, which is empty if the index does not exist yet."""
        options = {
            **self.connection_options(),
            "es.index.read.missing.as.empty": "true",
        }
        df = self.spark.read.format(_FORMAT).options(**options).load()
        return scan_filter(df) if scan_filter else df


Index = KeyedTable | SearchIndex


def open_index(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table-backed index that keeps the row with the highest event_no per video, regardless of arrival order."""
    return KeyedTable(spark, path, ["video_id"], newest_by=["event_no"])
