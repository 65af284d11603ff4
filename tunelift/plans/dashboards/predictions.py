"""The two dashboards over the index of scored uploads: predictions by music scenario, and channel trends."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.times import parse_timestamp, utc_date
from tunelift.models.scores import score_uploads
from tunelift.models.training import load_saved_models
from tunelift.operators.ranking import top_per_key
from tunelift.plans.dashboards.overview import channel_size
from tunelift.records.charts import current_titles
from tunelift.records.events import uploads
from tunelift.records.history import METRICS
from tunelift.records.music import NO_MUSIC, SCENARIOS, scenario_name
from tunelift.sources.tables import read_tables

_RANKED_PANELS = ("top_channels", "top_tracks", "top_videos")


@dataclass(frozen=True)
class DashboardFilter:
    """User-selected dashboard filters. Unset fields match all rows; date bounds are UTC and inclusive."""

    first_day: date | None = None
    last_day: date | None = None
    channel_ids: Collection[str] | None = None
    music_categories: Collection[int] | None = None
    min_subscribers: int = 0

    def condition(self) -> Column:
        """Build the filter predicate for scored uploads, which must have a ``day`` column."""
        conditions = [F.col("total_subscribers") >= self.min_subscribers]
        if self.first_day is not None:
            conditions.append(F.col("day") >= self.first_day)
        if self.last_day is not None:
            conditions.append(F.col("day") <= self.last_day)
        if self.channel_ids is not None:
            conditions.append(F.col("channel_id").isin(list(self.channel_ids)))
        if self.music_categories is not None:
            conditions.append(F.col("music_track").isin(list(self.music_categories)))
        return reduce(and_, conditions)


def aggregate_panels(
    scored_uploads: DataFrame,
    selection: DashboardFilter = DashboardFilter(),
    n: int = 10,
) -> DataFrame:
    """Count uploads and sum each scenario's predictions per ``panel`` and ``bucket``.

    All panels are computed in a single pass over the input. Ranked panels keep the top ``n`` buckets
    by predicted views, with their rank in ``position``.
    """
    bucket_exprs = {
        "totals": F.lit("all"),
        "by_music": scenario_name("music_track"),
        "by_channel_size": channel_size(),
        "by_day": F.col("day").cast("string"),
        "by_day_of_week": F.col("day_of_week").cast("string"),
        "by_hour": F.format_string("%02d", "hour"),
        "top_channels": F.col("channel_id"),
        "top_tracks": F.when(
            F.col("music_track") != NO_MUSIC, F.col("music_track_title_normalized")
        ),
        "top_videos": F.col("video_id"),
    }
    prediction_cols = [
        f"predicted_{metric}_{scenario}"
        for scenario in (*SCENARIOS.values(), "chosen")
        for metric in METRICS
    ]
    panels = (
        scored_uploads.withColumn("day", utc_date(parse_timestamp("published_at")))
        .filter(selection.condition())
        .withColumns(bucket_exprs)
        .unpivot(
            ["total_subscribers", "total_views", *prediction_cols],
            list(bucket_exprs),
            "panel",
            "bucket",
        )
        .filter("bucket IS NOT NULL")
        .groupBy("panel", "bucket")
        .agg(
            F.count("*").alias("n_uploads"),
            F.max("total_subscribers").alias("max_subscribers"),
            F.max("total_views").alias("max_channel_views"),
            *(F.sum(name).alias(name) for name in prediction_cols),
        )
        .withColumn(
            "chart_music_uplift",
            F.try_divide("predicted_views_music_top", "predicted_views_no_music"),
        )
    )
    # Give each bucket of an unranked panel its own partition key so the top-n filter keeps all of them.
    is_ranked = F.col("panel").isin(*_RANKED_PANELS)
    with_rank_key = panels.withColumn("contest", F.when(~is_ranked, F.col("bucket")))
    top_buckets = top_per_key(
        with_rank_key,
        ["panel", "contest"],
        [F.desc("predicted_views_chosen"), "bucket"],
        n,
    )
    return top_buckets.withColumn(
        "position", F.when(is_ranked, F.col("position"))
    ).drop("contest")


@report
def saved_dashboard_panels(
    spark: SparkSession, data_dir: str, selection: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Score the event log and compute the panels of the prediction and trend dashboards."""
    messages, chart_entries, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    scored = score_uploads(
        uploads(messages),
        current_titles(chart_entries, markets),
        load_saved_models(spark, data_dir),
    )
    return aggregate_panels(scored, selection)
