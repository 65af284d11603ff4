"""Entity resolution for songs that chart under multiple IDs."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.text import normalize_nfc
from tunelift.operators.components import connected_components
from tunelift.operators.joins import lookup
from tunelift.records.charts import first_record_per_song
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import materialized


def group_reissues(chart_entries: DataFrame) -> DataFrame:
    """Group song IDs that match, directly or transitively, on at least two of name, artists and duration.

    IDs that share a match key are each linked to the minimum ID for that key rather than pairwise.
    """
    attributes = {
        "name": normalize_nfc("name"),
        "artists": normalize_nfc("artists"),
        "length": F.col("duration_ms").cast("string"),
    }
    songs = materialized(
        first_record_per_song(chart_entries)
        .withColumns(attributes)
        .select("spotify_id", *attributes)
    )
    attribute_pairs = (
        F.struct(
            F.lit(pair_index).alias("kind"),
            F.col(first_col).alias("one"),
            F.col(second_col).alias("other"),
        )
        for pair_index, (first_col, second_col) in enumerate(
            combinations(attributes, 2)
        )
    )
    match_keys = ["kind", "one", "other"]
    song_keys = songs.select("spotify_id", F.inline(F.array(*attribute_pairs))).dropna()
    min_ids = song_keys.groupBy(*match_keys).agg(F.min("spotify_id").alias("lowest"))
    components = connected_components(
        lookup(song_keys, min_ids, match_keys).select("spotify_id", "lowest")
    )

    members = songs.join(
        components.withColumnRenamed("node", "spotify_id"), "spotify_id", "left"
    ).select("spotify_id", F.coalesce("root", "spotify_id").alias("group_id"), "name")
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count_distinct("name").alias("group_titles")
    )
    return lookup(members.drop("name"), group_stats, ["group_id"])


@report
def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that belong to reissues of the same song."""
    return group_reissues(read_table(spark, data_dir, "chart_entries"))
