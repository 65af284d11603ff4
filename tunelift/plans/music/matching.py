"""Detection of false positives and false negatives in exact title matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.text import (
    split_artist_names,
    normalize_case_and_spaces,
    normalize_nfc,
)
from tunelift.operators.edit_distance import edit_distance_join
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key
from tunelift.records.charts import chart_snapshot, current_titles
from tunelift.records.events import TRACK_KEYS, uploads, filter_events_with_tracks
from tunelift.sources.tables import read_tables
from tunelift.storage.workspace import checkpointed, materialized


def audit_matches(videos: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For each track with a charting title, count the songs with that title and those that also share an artist.

    The join key includes both title and artist name, so common titles do not cause join fan-out.
    """
    tracks = checkpointed(
        filter_events_with_tracks(videos)
        .groupBy(*TRACK_KEYS)
        .agg(F.count("*").alias("n_uploads"))
    )
    chart_credits = checkpointed(
        snapshot.select(
            normalize_nfc("name").alias("track_title"),
            split_artist_names("artists", ignore_case=True).alias("names"),
        )
        .groupBy("track_title", "names")
        .count()
    )
    title_counts = chart_credits.groupBy("track_title").agg(
        F.sum("count").alias("n_songs")
    )
    track_artists = tracks.select(
        *TRACK_KEYS,
        F.explode(split_artist_names("track_artist", ignore_case=True)).alias("name")
    )
    artist_matches = (
        lookup(
            track_artists,
            chart_credits.withColumn("name", F.explode("names")),
            ["track_title", "name"],
        )
        .drop("name")
        .distinct()
        .groupBy(*TRACK_KEYS)
        .agg(F.sum("count").alias("n_confirmed"))
    )
    return (
        lookup(tracks, title_counts, ["track_title"])
        .join(artist_matches, TRACK_KEYS, "left")
        .withColumns(
            {
                "n_songs_same_artist": zero_if_null("n_confirmed"),
                "is_doubtful": F.isnull("n_confirmed"),
            }
        )
        .drop("n_confirmed")
    )


@report
def title_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tracks classified as chart music whose title only matches charted songs by other artists."""
    upload_events, chart_entries, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    return audit_matches(uploads(upload_events), chart_snapshot(chart_entries, markets))


def find_fuzzy_matches(
    videos: DataFrame,
    chart_titles: DataFrame,
    max_distance: int = 2,
    min_length: int = 8,
) -> DataFrame:
    """Find the closest chart title for each track title with no exact match, ignoring case and spacing.

    Edit-distance matching applies only when both titles have at least ``min_length`` characters.
    """
    chart_titles = materialized(chart_titles)
    upload_counts = (
        filter_events_with_tracks(videos)
        .groupBy("track_title")
        .agg(F.count("*").alias("n_uploads"))
    )
    unmatched = materialized(
        upload_counts.join(chart_titles, "track_title", "left_anti").withColumn(
            "probe", normalize_case_and_spaces("track_title")
        )
    )
    targets = chart_titles.groupBy(
        normalize_case_and_spaces("track_title").alias("target")
    ).agg(F.min("track_title").alias("chart_title"))

    probes = unmatched.select("probe").distinct()
    fuzzy_matches = edit_distance_join(
        probes.filter(F.length("probe") >= min_length),
        targets.select("target").filter(F.length("target") >= min_length),
        max_distance,
    )
    candidates = lookup(
        fuzzy_matches.union(probes.selectExpr("probe", "probe", "0")),
        targets,
        ["target"],
    )
    best_matches = first_per_key(candidates, ["probe"], ["distance", "chart_title"])
    return lookup(unmatched, best_matches, ["probe"]).select(
        "track_title", "chart_title", "distance", "n_uploads"
    )


@report
def near_miss_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recognized titles that differ from a chart title only by case, spacing or a small typo."""
    upload_events, chart_entries, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    return find_fuzzy_matches(
        uploads(upload_events), current_titles(chart_entries, markets)
    )
