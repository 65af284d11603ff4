"""Point-in-time channel attributes for each upload."""

from pyspark.sql import DataFrame, SparkSession

from tunelift.catalog import report
from tunelift.operators.joins import asof_join
from tunelift.records.events import uploads
from tunelift.records.responses import channel_lookups
from tunelift.sources.tables import read_tables


def attach_channel_attributes(
    videos: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Join each upload to its channel's latest snapshot as of publication, and add the snapshot's age at that time."""
    snapshots = channel_lookups(channel_responses).fillna(
        0, ["total_subscribers", "total_views"]
    )
    uploads_df = videos.select("video_id", "channel_id", "published_at")
    joined = asof_join(
        uploads_df,
        snapshots,
        ["channel_id"],
        at="published_at",
        since="started_at",
        tie_break=["run_id"],
    )
    return joined.selectExpr(
        "video_id",
        "channel_id",
        "run_id",
        "channel_name",
        "total_subscribers",
        "total_views",
        "(unix_micros(published_at) - unix_micros(started_at)) DIV 1000000 AS age_seconds",
    )


@report
def channel_facts_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each upload with the latest channel name and counts known as of its publication time."""
    upload_events, channel_responses = read_tables(
        spark, data_dir, "upload_events", "channel_responses"
    )
    return attach_channel_attributes(uploads(upload_events), channel_responses)
