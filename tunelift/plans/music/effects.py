"""Effects of individual tracks and their audio features on views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import (
    correlation,
    log_per_subscriber,
    has_multiple_values,
)
from tunelift.functions.text import normalize_nfc
from tunelift.operators.grids import build_grid
from tunelift.operators.joins import lookup
from tunelift.operators.linear_systems import solve_symmetric
from tunelift.operators.ranking import first_per_key
from tunelift.records.events import TRACK_KEYS, uploads, filter_events_with_tracks
from tunelift.records.readings import latest_readings, join_settled_readings
from tunelift.sources.schemas import AUDIO_FEATURES
from tunelift.sources.tables import read_tables
from tunelift.storage.workspace import materialized


def correlate_audio_with_views(
    videos: DataFrame, video_stats: DataFrame, chart_entries: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of log views per subscriber against each audio feature.

    A title's audio features come from the first chart entry with that name.
    """
    title_features = chart_entries.filter("name IS NOT NULL").select(
        normalize_nfc("name").alias("track_title"), "line_no", *AUDIO_FEATURES
    )
    videos_with_stats = filter_events_with_tracks(videos).join(
        latest_readings(video_stats), "video_id"
    )
    observations = (
        lookup(
            videos_with_stats,
            first_per_key(title_features, ["track_title"], ["line_no"]),
            ["track_title"],
        )
        .withColumn("y", log_per_subscriber("view_count"))
        .unpivot("y", AUDIO_FEATURES, "feature", "x")
        .dropna()
    )
    feature_stats = observations.groupBy("feature").agg(
        F.count("*").alias("n_videos"),
        correlation("x", "y").alias("correlation"),
        F.when(
            has_multiple_values("x") & has_multiple_values("y"),
            F.expr("try_divide(covar_pop(x, y), var_pop(x))"),
        ).alias("slope"),
    )
    return (
        build_grid(videos.sparkSession, feature=AUDIO_FEATURES)
        .join(feature_stats, "feature", "left")
        .fillna(0, ["n_videos"])
    )


@report
def audio_features_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which audio features of charted songs correlate with views per subscriber."""
    upload_events, video_stats, chart_entries = read_tables(
        spark, data_dir, "upload_events", "video_stats", "chart_entries"
    )
    return correlate_audio_with_views(
        uploads(upload_events), video_stats, chart_entries
    )


def fit_track_effects(
    videos: DataFrame,
    video_stats: DataFrame,
    penalty: float = 5.0,
    min_age_hours: int = 72,
) -> DataFrame:
    """Fit log views as a mean plus a channel effect plus a track effect, with a ridge penalty on the effects.

    There is one coefficient per channel and per track, too many to hold on a single
    machine, so the sparse normal equations are solved as DataFrames.
    """
    videos_with_stats = join_settled_readings(
        filter_events_with_tracks(videos.filter("channel_id IS NOT NULL")),
        video_stats,
        min_age_hours,
    )
    channel_track_stats = materialized(
        videos_with_stats.groupBy("channel_id", *TRACK_KEYS)
        .agg(F.count("*").alias("n"), F.sum(F.log1p("view_count")).alias("total"))
        .withColumns(
            {
                "channel": F.to_json(F.array("channel_id")),
                "track": F.to_json(F.array(*TRACK_KEYS)),
            }
        )
    )
    global_mean = channel_track_stats.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    symmetric_edges = channel_track_stats.selectExpr(
        "stack(2, channel, track, track, channel) AS (node, neighbour)",
        "n AS weight",
        "total",
    )
    equations = symmetric_edges.groupBy("node").agg(
        (F.sum("weight") + penalty).alias("diagonal"),
        (F.sum("total") - F.sum("weight") * global_mean).alias("target"),
    )
    effects = solve_symmetric(equations, symmetric_edges).toDF("track", "effect")
    tracks = channel_track_stats.groupBy("track", *TRACK_KEYS).agg(
        F.sum("n").alias("n_videos"), F.count("*").alias("n_channels")
    )
    return tracks.join(effects, "track").select(
        *TRACK_KEYS, "n_videos", "n_channels", F.exp("effect").alias("view_multiplier")
    )


@report
def track_effects_net_of_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's view multiplier, controlling for channel effects."""
    upload_events, video_stats = read_tables(
        spark, data_dir, "upload_events", "video_stats"
    )
    return fit_track_effects(uploads(upload_events), video_stats)
