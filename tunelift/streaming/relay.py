"""Relay events from the event log to the topic consumed by the scoring stream."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.json_values import json_text, with_json_object, drop_json_keys
from tunelift.sources.files import FILES_BY_TIME, with_file_metadata, number_lines
from tunelift.sources.growing_file import tail_file
from tunelift.sources.tables import BATCH_BYTES, stream_table
from tunelift.sources.topics import FolderTopic, Topic
from tunelift.storage import folders
from tunelift.storage.batches import append_idempotently
from tunelift.storage.versions import CommitLog
from tunelift.storage.workspace import IntermediateTables, cached, output_path
from tunelift.streaming.running import RunningJob, start_batches

LOG_FILE_SUFFIXES = (".jsonl", ".ndjson")

# Top-level keys that log shippers add to an event.
ENVELOPE_KEYS = (
    "@version",
    "event",
    "file",
    "host",
    "http",
    "log",
    "path",
    "url",
    "user_agent",
)


def strip_envelope(
    messages: DataFrame, envelope_keys: Collection[str] = ENVELOPE_KEYS
) -> DataFrame:
    """Add ``is_object`` and remove the envelope keys from payloads that are JSON objects.

    All other content is unchanged. Objects also get ``video_id``, ``kept_keys`` and ``n_dropped`` columns.
    """
    parsed = with_json_object(messages, "payload", "event").withColumn(
        "is_object", F.isnotnull("event")
    )
    with_keys = parsed.withColumn(
        "keys",
        F.when(F.col("is_object"), F.array_distinct(F.json_object_keys("payload"))),
    )
    kept_keys = F.array_except("keys", F.lit(list(envelope_keys)))
    n_dropped = F.size("keys") - F.size(kept_keys)
    stripped = with_keys.withColumns(
        {
            "payload": F.when(
                n_dropped > 0, drop_json_keys("payload", envelope_keys)
            ).otherwise(F.col("payload")),
            "video_id": json_text("event", "video_id", "payload"),
            "kept_keys": F.array_join(F.sort_array(kept_keys), ","),
            "n_dropped": n_dropped,
        }
    )
    return stripped.drop("event", "keys")


def start_relay(
    messages: DataFrame,
    topic: Topic,
    job_dir: str,
    interval: str | None = None,
    echo: bool = False,
) -> RunningJob:
    """Forward every JSON object to the topic and write all other messages to ``<job_dir>/rejected``.

    If ``echo`` is set, also print the first events of each batch.
    """
    return start_batches(
        messages, partial(_forward_batch, topic, job_dir, echo), job_dir, interval
    )


def start_log_relay(
    spark: SparkSession,
    path: str,
    topic: Topic,
    job_dir: str,
    interval: str | None = None,
    echo: bool = False,
) -> RunningJob:
    """Relay raw event lines like ``start_relay``, assigning increasing event numbers in log order.

    ``path`` is either a growing ``.jsonl`` or ``.ndjson`` file, whose lines are numbered by byte offset, or a
    directory of completed files, whose lines are numbered by file and position, continuing across batches.
    """
    message_exprs = ["string(NULL) AS message_key", "received_at", "line AS payload"]
    if path.endswith(LOG_FILE_SUFFIXES):
        lines = tail_file(spark, path).withColumn("received_at", F.current_timestamp())
        return start_relay(
            lines.selectExpr("position AS event_no", *message_exprs),
            topic,
            job_dir,
            interval,
            echo,
        )

    line_count_log = CommitLog(spark, f"{job_dir}/line-counts")

    def number_and_forward(batch: DataFrame, batch_id: int) -> None:
        line_offset = line_count_log.read(batch_id)["n_lines"] if batch_id else 0
        with IntermediateTables() as staging:
            lines = number_lines(batch, FILES_BY_TIME, staging.write).withColumnRenamed(
                FILES_BY_TIME[0], "received_at"
            )
            messages = lines.selectExpr(
                f"line_no + {line_offset} AS event_no", *message_exprs
            )
            n_lines = _forward_batch(topic, job_dir, echo, messages, batch_id)
        if line_count_log.last_number() == batch_id:
            line_count_log.write(batch_id + 1, {"n_lines": line_offset + n_lines})

    folders.make_folder(spark, path)
    raw_lines = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES).text(path)
    return start_batches(
        with_file_metadata(raw_lines), number_and_forward, job_dir, interval
    )


def _forward_batch(
    topic: Topic, job_dir: str, echo: bool, messages: DataFrame, batch_id: int
) -> int:
    """Write a batch to all outputs, reading and parsing it only once, and return its message count."""
    with cached(strip_envelope(messages)) as stripped:
        counts = _send_objects(topic, stripped, batch_id)
        if counts["n_objects"] < counts["n_messages"]:
            append_idempotently(
                stripped.filter("NOT is_object").select(*messages.columns),
                f"{job_dir}/rejected",
                batch_id,
            )
        if echo:
            _filter_json_objects(stripped).select("payload").show(truncate=False)
    return counts["n_messages"]


def _filter_json_objects(stripped: DataFrame) -> DataFrame:
    return stripped.filter("is_object").drop("is_object")


def _send_objects(topic: Topic, stripped: DataFrame, batch_id: int) -> dict[str, int]:
    """Send a batch's JSON objects and return ``n_messages`` and ``n_objects``, counted in the same pass if possible."""
    count_exprs = F.count("*").alias("n_messages"), F.count_if("is_object").alias(
        "n_objects"
    )
    if isinstance(topic, FolderTopic):
        observation = Observation()
        topic.send(
            _filter_json_objects(stripped.observe(observation, *count_exprs)), batch_id
        )
        return observation.get
    # A connector that runs its own plan may never complete an observation, and waiting for it would hang the stream.
    topic.send(_filter_json_objects(stripped), batch_id)
    return stripped.select(*count_exprs).first().asDict()


def read_relayed(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read the messages that the relay has written to a folder topic."""
    reader = spark.read.schema(
        "event_no bigint, video_id string, kept_keys string, n_dropped int, payload string"
    )
    return reader.load(topic.path, topic.file_format).withColumnRenamed(
        "payload", "relayed"
    )


@report
def relay_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log, strip the log shipper's envelope fields and forward each event as JSON."""
    topic = FolderTopic(output_path(spark, "topic"))
    start_relay(
        stream_table(spark, data_dir, "upload_events"),
        topic,
        output_path(spark, "relay"),
    ).wait()
    return read_relayed(spark, topic)
