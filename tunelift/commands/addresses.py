"""Resolve command-line paths and URIs to sources and sinks."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tunelift.records.responses import Responses
from tunelift.sources.files import read_training_lines, stream_responses
from tunelift.sources.schemas import TABLE_SCHEMAS
from tunelift.sources.tables import stream_table, table_path
from tunelift.sources.topics import FolderTopic, KafkaTopic, Topic
from tunelift.storage import folders
from tunelift.storage.index import Index, SearchIndex, open_index


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://servers/name``, or a directory-backed topic otherwise."""
    uri = urlsplit(address)
    return (
        KafkaTopic(uri.netloc, uri.path.strip("/"))
        if uri.scheme == "kafka"
        else FolderTopic(address)
    )


def index_at(spark: SparkSession, address: str) -> Index:
    """Return an Elasticsearch index for ``es://host:port/name``, or a table-backed index otherwise."""
    uri = urlsplit(address)
    if uri.scheme == "es":
        return SearchIndex(
            spark, uri.path.strip("/"), uri.hostname, uri.port or SearchIndex.port
        )
    return open_index(spark, address)


def history_at(spark: SparkSession, address: str) -> DataFrame:
    """Read the video history as Parquet if the path ends in ``.parquet``, or as JSON Lines otherwise."""
    if address.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["video_history"]).parquet(address)
    return read_training_lines(spark, address)


def open_response_streams(spark: SparkSession, address: str) -> Responses:
    """Open the four response streams from a directory with one table or JSON Lines subdirectory per stream."""
    read_stream = (
        stream_table
        if folders.exists(spark, table_path(address, "search_responses"))
        else stream_responses
    )
    return Responses(*(read_stream(spark, address, name) for name in Responses._fields))
