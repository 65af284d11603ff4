"""Reports on collector polling: change detection, outages and API quota usage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import has_multiple_values
from tunelift.functions.times import SECONDS_PER_HOUR, floor_timestamp, utc_date
from tunelift.operators.joins import lookup
from tunelift.operators.ordered import (
    sum_before,
    with_previous,
    with_running_aggregates,
)
from tunelift.records.responses import (
    published_during_run,
    refused,
    sightings,
    succeeded,
)
from tunelift.sources.tables import read_table, read_tables
from tunelift.storage.workspace import checkpointed, materialized

POLL_ORDER = ["polled_at", "poll_id"]
DAILY_QUOTA = 10_000
POLL_COST = 100
LOOKUP_COST = 1

_BUCKET_SECONDS = 600


def _filter_change_candidates(polls: DataFrame, outcome: Column) -> DataFrame:
    """Return the distinct polls at which ``outcome`` could change, to reduce the number of rows to sort.

    If all of a run's polls in a ten-minute bucket have the same outcome, only those with the earliest
    timestamp are kept.
    """
    bucketed = polls.withColumn("slot", floor_timestamp("polled_at", _BUCKET_SECONDS))
    bucket_stats = bucketed.groupBy("run_id", "slot").agg(
        has_multiple_values(F.xxhash64(outcome)).alias("is_mixed"),
        F.min("polled_at").alias("first_at"),
    )
    candidates = lookup(bucketed, bucket_stats, ["run_id", "slot"]).filter(
        "is_mixed OR polled_at = first_at"
    )
    return candidates.select(*polls.columns).distinct()


def detect_changes(
    search_responses: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Return each run's new-video detections without consecutive duplicates: A, A, B, A becomes A, B, A."""
    detections = published_during_run(sightings(search_responses), channel_responses)
    polls = _filter_change_candidates(
        detections.select("poll_id", "run_id", "polled_at", "video_id"),
        F.col("video_id"),
    )
    with_lag = with_previous(
        polls, ["run_id"], POLL_ORDER, "video_id", "previous_video_id"
    )
    changes = checkpointed(with_lag.filter("NOT video_id <=> previous_video_id"))
    first_ids = changes.groupBy("run_id", "video_id").agg(
        F.min_by("poll_id", F.struct(*POLL_ORDER)).alias("first_id")
    )
    with_first_id = lookup(changes, first_ids, ["run_id", "video_id"])
    return with_first_id.selectExpr(
        *changes.columns, "poll_id != first_id AS is_repeat"
    )


@report
def poll_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polls at which the newest video changed within a collector run."""
    return detect_changes(
        *read_tables(spark, data_dir, "search_responses", "channel_responses")
    )


def find_outages(search_responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed polls in each run.

    Polls are grouped by the count of preceding successes, which is the same for a streak's failures
    and the success that ends it.
    """
    polls = search_responses.select(
        "run_id",
        *POLL_ORDER,
        "channel_id",
        succeeded().alias("succeeded"),
        refused().alias("refused"),
    )
    # Every failure must be counted, so use its poll ID as a unique outcome to keep it from being filtered out.
    candidates = _filter_change_candidates(
        polls, F.when(~F.col("succeeded"), F.col("poll_id"))
    )
    with_streak_id = with_running_aggregates(
        candidates,
        ["run_id"],
        POLL_ORDER,
        stretch=sum_before(F.col("succeeded").cast("int")),
    )
    streaks = with_streak_id.groupBy("run_id", "stretch").agg(
        F.min(F.struct(*POLL_ORDER, "channel_id")).alias("opening"),
        F.expr("max(polled_at) FILTER (WHERE NOT succeeded) AS last_failed_at"),
        F.expr("max(polled_at) FILTER (WHERE succeeded) AS recovered_at"),
        F.expr("count_if(NOT succeeded) AS n_failed"),
        F.expr("count_if(refused) AS n_refused"),
    )
    return streaks.filter(F.col("n_failed") >= min_failures).selectExpr(
        "opening.poll_id AS first_poll_id",
        "run_id",
        "opening.channel_id AS channel_id",
        "opening.polled_at AS started_at",
        "last_failed_at",
        "recovered_at",
        "n_failed",
        "n_refused",
    )


@report
def polling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collector run's periods of consecutive poll failures and their recovery times."""
    return find_outages(read_table(spark, data_dir, "search_responses"))


def _requests_with_cost(
    search_responses: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Union polls and channel lookups and add their quota ``cost``. Rows are not deduplicated."""
    polls = search_responses.selectExpr(
        "poll_id AS request_id",
        "true AS is_poll",
        "channel_id",
        "polled_at AS sent_at",
        "http_status",
    )
    lookups = channel_responses.selectExpr(
        "run_id", "false", "channel_id", "started_at", "http_status"
    )
    cost = F.when(F.col("is_poll"), POLL_COST).otherwise(LOOKUP_COST)
    return polls.union(lookups).withColumns(
        {"cost": cost, "hour": floor_timestamp("sent_at", SECONDS_PER_HOUR)}
    )


def track_quota(
    search_responses: DataFrame, channel_responses: DataFrame, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Compute quota units used per channel and UTC day, and when the quota was first exceeded.

    Failed requests cost the same as successful ones. Hourly totals identify the hour in which the quota
    was exceeded, so only that hour's requests need to be sorted.
    """
    requests = _requests_with_cost(search_responses, channel_responses)
    daily_keys = ["channel_id", "day"]
    hourly_keys = ["channel_id", "hour"]
    hourly_usage = materialized(
        requests.distinct()
        .groupBy(*hourly_keys, utc_date("hour").alias("day"))
        .agg(
            F.expr("count_if(is_poll) AS n_polls"),
            F.expr("count_if(NOT is_poll) AS n_lookups"),
            F.sum("cost").alias("units"),
            F.count_if(refused()).alias("n_refused"),
        )
        .withColumn(
            "spent",
            F.sum("units").over(Window.partitionBy(*daily_keys).orderBy("hour")),
        )
        .withColumn("units_left", quota - (F.col("spent") - F.col("units")))
    )
    breach_hours = hourly_usage.filter("0 <= units_left AND units_left < units").select(
        *hourly_keys, "day", "units_left"
    )
    candidates = lookup(requests, breach_hours, hourly_keys).distinct()
    over_quota_requests = (
        with_running_aggregates(
            candidates, daily_keys, ["sent_at", "request_id"], spent=sum_before("cost")
        )
        .filter("spent + cost > units_left")
        .select(*daily_keys, "sent_at")
    )
    return (
        hourly_usage.unionByName(over_quota_requests, allowMissingColumns=True)
        .groupBy(*daily_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_polls", "n_lookups", "units")),
            F.min("sent_at").alias("exceeded_at"),
            F.sum("n_refused").alias("n_refused"),
        )
    )


@report
def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's daily API quota usage and when the quota was exceeded."""
    return track_quota(
        *read_tables(spark, data_dir, "search_responses", "channel_responses")
    )
