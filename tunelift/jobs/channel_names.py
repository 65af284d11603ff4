"""A slowly changing dimension (SCD Type 2) of channel names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.text import normalize_nfc
from tunelift.operators.joins import lookup
from tunelift.operators.ordered import (
    sum_before,
    with_previous,
    with_running_aggregates,
)
from tunelift.records.responses import channel_lookups
from tunelift.sources.tables import read_table
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import output_path

_ORDER_COLUMNS = ["started_at", "run_id"]


def build_name_versions(lookups_df: DataFrame) -> DataFrame:
    """Collapse a channel's consecutive lookups with the same ``channel_name`` into a version, valid until the next."""
    lagged_df = with_previous(
        lookups_df, ["channel_id"], _ORDER_COLUMNS, "channel_name", "previous_name"
    )
    flagged_df = lagged_df.withColumn(
        "opens", F.expr("int(NOT channel_name <=> previous_name)")
    ).drop("previous_name")
    numbered_df = with_running_aggregates(
        flagged_df, ["channel_id"], _ORDER_COLUMNS, opened_before=sum_before("opens")
    )
    # A lookup that starts a new version is also emitted for the previous version, to set its valid_to.
    exploded_df = numbered_df.withColumn(
        "version_no",
        F.expr("explode(sequence(int(opened_before), int(opened_before + opens)))"),
    )
    belongs_to_version = "version_no = opened_before + opens"
    return (
        exploded_df.filter("version_no > 0")
        .groupBy("channel_id", "version_no")
        .agg(
            F.expr(
                f"max(channel_name) FILTER (WHERE {belongs_to_version}) AS channel_name"
            ),
            F.expr("min(started_at) AS valid_from"),
            F.expr(
                f"max(started_at) FILTER (WHERE NOT {belongs_to_version}) AS valid_to"
            ),
            F.expr(f"count_if({belongs_to_version}) AS n_lookups"),
        )
    )


def open_name_versions(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open the channel name versions table maintained by ``merge_lookups``."""
    return KeyedTable(spark, f"{table_dir}/versions", ["channel_id", "version_no"])


def merge_lookups(channel_responses: DataFrame, table_dir: str) -> DataFrame:
    """Merge new, late-arriving or duplicate lookups into the versions table and return all versions.

    A late-arriving lookup can split a version, so lookups are also stored and the affected channels are
    recomputed. Adding lookups never reduces the number of versions, so no deletes are needed.
    """
    spark = channel_responses.sparkSession
    lookups = KeyedTable(spark, f"{table_dir}/lookups", ["channel_id", "run_id"])
    versions = open_name_versions(spark, table_dir)
    updates_df = channel_lookups(channel_responses).filter("channel_name IS NOT NULL")
    lookups.upsert(
        updates_df.select(
            "channel_id",
            *_ORDER_COLUMNS,
            normalize_nfc("channel_name").alias("channel_name"),
        )
    )
    versions.upsert(
        build_name_versions(
            lookup(
                lookups.read(),
                updates_df.select("channel_id").distinct(),
                ["channel_id"],
            )
        )
    )
    return versions.read()


@report
def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 channel table from repeated lookups, with one validity period per name version."""
    return merge_lookups(
        read_table(spark, data_dir, "channel_responses"),
        output_path(spark, "channel-names"),
    )
