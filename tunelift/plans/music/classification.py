"""Classification of uploads as having no music, non-chart music or chart music."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.text import normalize_nfc
from tunelift.functions.times import utc_date
from tunelift.records.charts import get_market_chart_entries
from tunelift.records.events import uploads
from tunelift.records.music import read_classified_uploads, with_music_category
from tunelift.sources.tables import read_tables


@report
def classify_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each upload's music by matching its normalized title with the current chart snapshot."""
    return read_classified_uploads(spark, data_dir).select(
        "video_id",
        "title_normalized",
        normalize_nfc("track_artist").alias("artist_normalized"),
        "music_category",
    )


def classify_by_publication_day(
    videos: DataFrame, market_entries: DataFrame
) -> DataFrame:
    """Join each upload to the chart entries for its UTC publication date and the previous day.

    Adds ``published_on``, ``music_category``, and the ``n_countries`` and ``best_rank`` of the matching entries.
    """
    snapshots = (
        market_entries.filter("name IS NOT NULL")
        .withColumn("track_title", normalize_nfc("name"))
        .withColumn(
            "published_on",
            F.explode(F.array("snapshot_date", F.date_add("snapshot_date", 1))),
        )
        .groupBy("track_title", "published_on")
        .agg(
            F.count_distinct("country").alias("n_countries"),
            F.min("daily_rank").alias("best_rank"),
        )
    )
    dated_videos = videos.withColumn("published_on", utc_date("published_at"))
    return with_music_category(
        dated_videos, snapshots, also_on=("published_on",)
    ).fillna(0, ["n_countries"])


@report
def classify_music_at_publish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload's music using the charts as of its publication date instead of the current snapshot."""
    upload_events, chart_entries, markets = read_tables(
        spark, data_dir, "upload_events", "chart_entries", "markets"
    )
    classified = classify_by_publication_day(
        uploads(upload_events), get_market_chart_entries(chart_entries, markets)
    )
    return classified.select(
        "video_id", "published_on", "music_category", "n_countries", "best_rank"
    )
