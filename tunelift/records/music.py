"""Classify uploads into three music categories, which are also the models' prediction scenarios."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.functions.text import normalize_nfc
from tunelift.operators.joins import lookup
from tunelift.records.charts import current_titles
from tunelift.records.events import uploads
from tunelift.sources.tables import read_tables

NO_MUSIC, OTHER_MUSIC, CHART_MUSIC = 0, 1, 2
SCENARIOS = {NO_MUSIC: "no_music", OTHER_MUSIC: "music_base", CHART_MUSIC: "music_top"}


def scenario_name(category_column: str) -> Column:
    """Map a music category column to its scenario name."""
    return F.get(F.lit(list(SCENARIOS.values())), category_column)


def with_music_category(
    events: DataFrame, titles: DataFrame, also_on: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``title_normalized``, ``music_category`` and any extra columns from ``titles``.

    Events without a track are classified as no music. A track is chart music if its NFC-normalized title
    matches a ``track_title`` in ``titles``, regardless of artist. Matching is case- and whitespace-sensitive.
    ``also_on`` lists additional join keys for titles that change over time. ``titles`` must be unique on
    the join keys.
    """
    normalized = events.withColumn("title_normalized", normalize_nfc("track_title"))
    with_join_key = normalized.withColumn(
        "matched_title", F.when(F.col("has_track"), F.col("title_normalized"))
    )
    chart_titles = titles.withColumnRenamed("track_title", "matched_title").withColumn(
        "is_charted", F.lit(True)
    )
    category = (
        F.when(~F.col("has_track"), NO_MUSIC)
        .when(F.col("is_charted"), CHART_MUSIC)
        .otherwise(OTHER_MUSIC)
    )
    joined = lookup(with_join_key, chart_titles, ["matched_title", *also_on], "left")
    return joined.withColumn("music_category", category).drop(
        "matched_title", "is_charted"
    )


def read_classified_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads and add ``music_category`` based on the current chart snapshot."""
    messages, records, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    return with_music_category(uploads(messages), current_titles(records, markets))
