"""Detection of tracks that trend in shorts before they chart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import utc_date, week_start
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import top_per_key
from tunelift.records.charts import get_market_chart_entries, title_days
from tunelift.records.events import TRACK_KEYS, uploads, filter_events_with_tracks
from tunelift.sources.tables import read_tables


def find_rising_tracks(
    videos: DataFrame, market_entries: DataFrame, n: int = 10
) -> DataFrame:
    """Return each week's top ``n`` tracks by week-over-week channel gain, among titles that had not yet charted.

    ``entry_date`` is the date the title later entered the charts, if any, which shows how predictive the list is.
    """
    previous_week_window = (
        Window.partitionBy(*TRACK_KEYS)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rising_tracks = (
        filter_events_with_tracks(videos)
        .groupBy(week_start(utc_date("published_at")).alias("week_start"), *TRACK_KEYS)
        .agg(
            F.count("*").alias("n_uploads"),
            F.count_distinct("channel_id").alias("n_channels"),
        )
        .withColumn(
            "channel_gain",
            F.col("n_channels")
            - zero_if_null(F.max("n_channels").over(previous_week_window)),
        )
        .filter("channel_gain > 0")
    )
    entry_dates = (
        title_days(market_entries)
        .groupBy(F.col("title").alias("track_title"))
        .agg(F.min("day").alias("entry_date"))
    )
    uncharted = lookup(rising_tracks, entry_dates, ["track_title"], "left").filter(
        "entry_date IS NULL OR entry_date >= date_add(week_start, 7)"
    )
    top_tracks = top_per_key(
        uncharted,
        ["week_start"],
        [F.desc("channel_gain"), F.desc("n_uploads"), *TRACK_KEYS],
        n,
    )
    return top_tracks.select(
        "week_start",
        "position",
        *TRACK_KEYS,
        "n_uploads",
        "n_channels",
        "channel_gain",
        "entry_date"
    )


@report
def rising_uncharted_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks gaining the most channels each week before they have charted in any market."""
    upload_events, chart_entries, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    return find_rising_tracks(
        uploads(upload_events), get_market_chart_entries(chart_entries, markets)
    )
