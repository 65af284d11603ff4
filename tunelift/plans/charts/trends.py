"""Song trends in the daily charts.

Time-series windows run over one row per day, so their partition size is bounded by the date range
regardless of a song's popularity.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.text import normalize_nfc
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import top_per_key
from tunelift.records.charts import (
    get_market_chart_entries,
    placings,
    filter_ranked_records,
    title_days,
)
from tunelift.sources.tables import read_table, read_tables
from tunelift.storage.workspace import checkpointed


def rank_by_reach(market_entries: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top ``n`` songs by number of countries charted in, with day-over-day changes."""
    daily_stats = market_entries.groupBy("snapshot_date", "spotify_id").agg(
        F.count("*").alias("n_countries"),
        F.min("daily_rank").alias("best_rank"),
        F.min_by("name", "line_no").alias("name"),
    )
    previous_day_window = (
        Window.partitionBy("spotify_id")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-1, -1)
    )
    with_lag = daily_stats.withColumn(
        "before", F.max(F.struct("n_countries", "best_rank")).over(previous_day_window)
    )
    return top_per_key(
        with_lag,
        ["snapshot_date"],
        [F.desc("n_countries"), "best_rank", "spotify_id"],
        n,
    ).select(
        "snapshot_date",
        "position",
        "spotify_id",
        normalize_nfc("name").alias("name"),
        "n_countries",
        "best_rank",
        (F.col("n_countries") - zero_if_null("before.n_countries")).alias(
            "country_change"
        ),
        (F.col("before.best_rank") - F.col("best_rank")).alias("rank_change"),
    )


@report
def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's 20 most widely charting songs and report the change in their reach."""
    return rank_by_reach(
        get_market_chart_entries(
            *read_tables(spark, data_dir, "chart_entries", "markets")
        )
    )


def find_streaks(chart_entries: DataFrame) -> DataFrame:
    """Find streaks of consecutive chart days per song and country (gaps and islands).

    A day on which the country's entire chart is missing does not end a streak.
    """
    day_window = Window.partitionBy("country").orderBy("snapshot_date")
    chart_days = (
        filter_ranked_records(chart_entries)
        .select("country", "snapshot_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(day_window),
                "is_last": F.lead("snapshot_date").over(day_window).isNull(),
            }
        )
    )
    song_country_window = Window.partitionBy("spotify_id", "country")
    streaks = (
        lookup(placings(chart_entries), chart_days, ["country", "snapshot_date"])
        .withColumn(
            "days_missed",
            F.col("day_no")
            - F.row_number().over(song_country_window.orderBy("day_no")),
        )
        .groupBy("spotify_id", "country", "days_missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.expr(
                "min(struct(daily_rank AS peak_rank, snapshot_date AS peak_date)) AS peak"
            ),
            F.bool_or("is_last").alias("is_open"),
        )
        .withColumn(
            "streak_no", F.row_number().over(song_country_window.orderBy("days_missed"))
        )
    )
    return streaks.select(
        "spotify_id",
        "country",
        "streak_no",
        "first_date",
        "last_date",
        "n_days",
        "peak.*",
        "is_open",
    )


@report
def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each song's chart streaks and re-entries per country."""
    return find_streaks(read_table(spark, data_dir, "chart_entries"))


def find_title_changes(market_entries: DataFrame) -> DataFrame:
    """Return the dates on which each title entered or left the two-day snapshot.

    A chart entry keeps its title in the snapshot for two days, so only a longer gap counts as a change.
    """
    title_dates = checkpointed(title_days(market_entries))
    title_window = Window.partitionBy("title").orderBy("day")
    day, expiry = F.col("day"), F.date_add("day", 2)
    entry_date = F.when(
        F.date_add(F.lag("day").over(title_window), 2) >= day, None
    ).otherwise(day)
    exit_date = F.when(F.lead("day").over(title_window) <= expiry, None).otherwise(
        expiry
    )
    boundaries = title_dates.select(
        "title", entry_date.alias("entered"), exit_date.alias("left")
    )
    changes = boundaries.unpivot("title", ["entered", "left"], "change", "day")
    return changes.filter(day <= title_dates.agg(F.max("day")).scalar()).select(
        "title", "day", "change"
    )


@report
def viral_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each title started or stopped counting as chart music."""
    return find_title_changes(
        get_market_chart_entries(
            *read_tables(spark, data_dir, "chart_entries", "markets")
        )
    )
