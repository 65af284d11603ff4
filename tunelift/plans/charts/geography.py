"""Chart comparisons across countries and regions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import null_if_nan
from tunelift.functions.text import split_artist_names
from tunelift.functions.times import week_start
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key, top_per_key
from tunelift.operators.shared_items import count_shared_items
from tunelift.records.charts import placings, filter_ranked_records
from tunelift.sources.tables import read_table, read_tables
from tunelift.storage.workspace import checkpointed


def trace_spread(chart_entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each song's first chart entry per country, with the days since it first charted in any country."""
    debuts = first_per_key(
        filter_ranked_records(chart_entries),
        ["spotify_id", "country"],
        ["snapshot_date", "line_no"],
    )
    song_window = Window.partitionBy("spotify_id").orderBy("snapshot_date")
    return lookup(debuts, markets, ["country"], "left").select(
        "spotify_id",
        "country",
        "region_name",
        F.col("snapshot_date").alias("first_date"),
        F.col("daily_rank").alias("entry_rank"),
        F.datediff("snapshot_date", F.min("snapshot_date").over(song_window)).alias(
            "lag_days"
        ),
        F.dense_rank().over(song_window).alias("wave"),
        F.count("*").over(song_window).alias("countries_reached"),
    )


@report
def song_spread_across_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace where each song charted first and how many days it took to reach every other country."""
    return trace_spread(*read_tables(spark, data_dir, "chart_entries", "markets"))


def rank_artists_by_region(
    chart_entries: DataFrame, markets: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` artists by chart entry count per region and week, with their share of all entries."""
    group_keys = ["region_name", "week_start"]
    song_counts = checkpointed(
        lookup(placings(chart_entries), markets, ["country"])
        .groupBy(
            "region_name",
            week_start("snapshot_date").alias("week_start"),
            "spotify_id",
            "artists",
        )
        .count()
    )
    artist_counts = (
        song_counts.withColumn("artist", F.explode(split_artist_names("artists")))
        .groupBy(*group_keys, "artist")
        .agg(
            F.sum("count").alias("n_placings"),
            F.count_distinct("spotify_id").alias("n_songs"),
        )
    )
    top_artists = top_per_key(
        artist_counts, group_keys, [F.desc("n_placings"), "artist"], n
    )
    totals = song_counts.groupBy(*group_keys).agg(F.sum("count").alias("n_all"))
    return top_artists.join(totals, group_keys).selectExpr(
        *group_keys,
        "position",
        "artist",
        "n_placings",
        "n_songs",
        "n_placings / n_all AS share",
    )


@report
def top_artists_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten artists with the most chart entries in each region and week."""
    return rank_artists_by_region(
        *read_tables(spark, data_dir, "chart_entries", "markets")
    )


def compare_countries(chart_entries: DataFrame) -> DataFrame:
    """Compute song overlap and Jaccard similarity per country pair, and how often each charted a song first.

    Pairs with no songs in common are omitted.
    """
    first_day = F.min(F.unix_date("snapshot_date")).alias("day")
    debuts = checkpointed(
        filter_ranked_records(chart_entries)
        .groupBy("spotify_id", "country")
        .agg(first_day)
    )
    song_counts = debuts.groupBy("country").count()
    pairs = count_shared_items(
        debuts, item="spotify_id", member="country", arrival="day"
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, song_counts.toDF(side, f"size_{side}"), [side])
    return pairs.selectExpr(
        "a AS country_a",
        "b AS country_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
        "n_a_first",
        "n_b_first",
    )


@report
def country_taste_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country pairs by their charting songs and by which country usually charts a song first."""
    return compare_countries(read_table(spark, data_dir, "chart_entries"))


def summarize_audio_features(chart_entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up mean audio features of chart entries by month, region and country, marking subtotals as ``all``."""
    dimensions = ["month", "region_name", "country"]
    month = F.substring(F.col("snapshot_date").cast("string"), 1, len("yyyy-MM"))
    profile = (
        lookup(placings(chart_entries), markets, ["country"])
        .withColumn("month", month)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("n_placings"),
            F.count_distinct("spotify_id").alias("n_songs"),
            *(
                F.avg(null_if_nan(name)).alias(f"avg_{name}")
                for name in ("danceability", "energy", "valence", "tempo")
            ),
            F.avg(F.col("is_explicit").cast("int")).alias("explicit_share"),
        )
    )
    return profile.select("level", *profile.drop("level").columns).fillna(
        "all", dimensions
    )


@report
def audio_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audio features of charting songs by month, region and country, with subtotals."""
    return summarize_audio_features(
        *read_tables(spark, data_dir, "chart_entries", "markets")
    )
