"""Event message streams backed by a Kafka topic or by a directory that emulates one.

Both produce the ``upload_events`` columns: event_no, message_key, received_at and payload.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.sources.schemas import TABLE_SCHEMAS
from tunelift.sources.tables import BATCH_BYTES, stream_parquet
from tunelift.storage import folders
from tunelift.storage.batches import append_idempotently

START_POSITIONS = ("earliest", "latest")


def _validate_start_position(start_position: str) -> None:
    if start_position not in START_POSITIONS:
        raise ValueError(
            f"the start position must be one of {START_POSITIONS}, not {start_position!r}"
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic, stored as Parquet if the path ends in ``.parquet`` and as JSON Lines otherwise."""

    path: str

    @property
    def file_format(self) -> str:
        """The storage format: ``parquet`` or ``json``."""
        return "parquet" if self.path.rstrip("/").endswith(".parquet") else "json"

    def subscribe(
        self, spark: SparkSession, consumer_dir: str, start_position: str = "earliest"
    ) -> DataFrame:
        """Stream the messages. ``latest`` skips files that existed when the consumer first started.

        The first start time is persisted in ``consumer_dir``, so a restart does not skip files added since.
        """
        _validate_start_position(start_position)
        messages = self._all_messages(spark)
        if start_position == "earliest":
            return messages
        start_marker = f"{consumer_dir}/first-start.json"
        if not folders.exists(spark, start_marker):
            folders.create_json_file(spark, start_marker, {"topic": self.path})
        file_modified_millis = F.unix_millis("_metadata.file_modification_time")
        return messages.filter(
            file_modified_millis >= folders.modified_millis(spark, start_marker)
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of messages exactly once."""
        append_idempotently(
            messages,
            self.path,
            batch_id,
            self.file_format,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )

    def _all_messages(self, spark: SparkSession) -> DataFrame:
        if self.file_format == "parquet":
            return stream_parquet(spark, self.path, "upload_events")
        folders.make_folder(spark, self.path)
        reader = spark.readStream.schema(TABLE_SCHEMAS["upload_events"]).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        return reader.json(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath.

    Messages are keyed by video ID, which spreads a high-volume channel across all partitions, and carry
    their ``event_no`` in a header. Messages from other producers may be in any partition, and offsets are
    not comparable across partitions, so their ``event_no`` is derived from the timestamp, with the offset
    breaking ties within a millisecond.
    """

    servers: str
    name: str
    batch_messages: int = 50_000_000

    def read_options(self, start_position: str) -> dict[str, str]:
        """Return the options for the Kafka source."""
        _validate_start_position(start_position)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_position,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.batch_messages),
        }

    def subscribe(
        self, spark: SparkSession, consumer_dir: str, start_position: str = "earliest"
    ) -> DataFrame:
        """Stream the messages. The starting offsets are stored in the query's own checkpoint."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.read_options(start_position))
            .load()
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Send a micro-batch of messages with at-least-once delivery. Duplicates share the same ``event_no``."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Deserialize binary Kafka records into messages."""
    header_event_no = "try_cast(string(get(filter(headers, header -> header.key = 'event_no'), 0).value) AS bigint)"
    return records.selectExpr(
        f"coalesce({header_event_no}, shiftleft(unix_millis(timestamp), 21) + pmod(offset, {2**21})) AS event_no",
        "string(key) AS message_key",
        "timestamp AS received_at",
        "string(value) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert relayed messages to Kafka's key, value and headers columns."""
    headers = (
        "array(struct('event_no' AS key, binary(string(event_no)) AS value)) AS headers"
    )
    return messages.selectExpr("video_id AS key", "payload AS value", headers)
