"""Parsing and schema profiling of event log payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.json_values import (
    json_members,
    json_type,
    json_value,
    with_json_object,
)
from tunelift.functions.times import utc_date_fields, utc_time_fields
from tunelift.records.events import valid_events
from tunelift.sources.schemas import EVENT_LAYOUT, TRACK_FIELDS
from tunelift.sources.tables import read_table


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten valid events into typed rows, with UTC date and time fields derived from ``published_at``."""
    flattened = events.select(
        "event_no",
        "video_id",
        "title",
        "description",
        "published_at",
        *EVENT_LAYOUT["channel_info"],
        "music_status",
        *(f"track_{name}" for name in TRACK_FIELDS),
    )
    return flattened.withColumns(
        {**utc_date_fields("published_at"), **utc_time_fields("published_at")}
    )


@report
def parse_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw event messages into a flat, typed table."""
    return flatten_events(valid_events(read_table(spark, data_dir, "upload_events")))


def count_fields(messages: DataFrame) -> DataFrame:
    """Count payloads by field path and JSON type, at the top level and within declared nested objects."""
    parents = {"": F.col("event")} | {
        f"{key}.": json_value("event", key)
        for key, nested in EVENT_LAYOUT.items()
        if nested
    }
    structs = (
        F.struct(F.lit(prefix).alias("prefix"), parent.alias("parent"))
        for prefix, parent in parents.items()
    )
    declared_paths = [
        *EVENT_LAYOUT,
        *(f"{key}.{name}" for key, nested in EVENT_LAYOUT.items() for name in nested),
    ]
    return (
        with_json_object(messages, "payload", "event")
        .select("event_no", F.inline(F.array(*structs)))
        .select("event_no", "prefix", F.explode(json_members("parent")))
        .groupBy(
            F.concat("prefix", "key").alias("path"),
            json_type("value").alias("json_type"),
        )
        .agg(F.count("*").alias("n_events"), F.min("event_no").alias("first_event_no"))
        .withColumn("is_declared", F.col("path").isin(declared_paths))
    )


@report
def event_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the event log to detect schema drift."""
    return count_fields(read_table(spark, data_dir, "upload_events"))
