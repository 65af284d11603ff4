"""Keep the stored music categories in sync with the chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.records.charts import (
    filter_accepted_records,
    current_titles,
    parse_chart_lines,
)
from tunelift.records.events import TRACK_KEYS
from tunelift.records.history import METRICS
from tunelift.records.music import (
    NO_MUSIC,
    SCENARIOS,
    read_classified_uploads,
    with_music_category,
)
from tunelift.sources.tables import read_tables
from tunelift.storage.index import Index
from tunelift.storage.keyed_table import KeyedTable
from tunelift.storage.workspace import materialized, output_path


def upsert_classified_uploads(classified: DataFrame, path: str) -> KeyedTable:
    """Upsert uploads with their track and category into the table of classified uploads."""
    table = KeyedTable(classified.sparkSession, path, ["video_id"], ["event_no"])
    table.upsert(
        classified.select(
            "video_id",
            "event_no",
            "channel_id",
            *TRACK_KEYS,
            "has_track",
            "music_category",
        )
    )
    return table


def _find_changed_categories(classified: DataFrame, titles: DataFrame) -> DataFrame:
    """Return uploads whose ``music_category`` changes given ``titles``, with the previous value in ``old_category``."""
    tracks = classified.filter("has_track").withColumnRenamed(
        "music_category", "old_category"
    )
    return materialized(
        with_music_category(tracks, titles).filter("music_category != old_category")
    )


def reclassify(table: KeyedTable, titles: DataFrame) -> DataFrame:
    """Update only the stored uploads whose category changes with the new titles, and return those changes."""
    stored = table.read()
    changes = _find_changed_categories(stored, titles)
    table.upsert(changes.select(*stored.columns))
    return changes.selectExpr(
        "video_id",
        "title_normalized AS track_title",
        "old_category",
        "music_category AS new_category",
    )


def reclassify_scores(index: Index, titles: DataFrame) -> None:
    """Reclassify the scored uploads in the index. It stores every scenario's prediction, so inference is not rerun."""
    stored = index.read()
    classified = stored.selectExpr(
        "*",
        "music_track_title AS track_title",
        "music_track AS music_category",
        f"music_track != {NO_MUSIC} AS has_track",
    )
    updated_columns = {"music_track": F.col("music_category")}
    for metric in METRICS:
        scenarios = F.array(
            *(f"predicted_{metric}_{name}" for name in SCENARIOS.values())
        )
        updated_columns[f"predicted_{metric}_chosen"] = F.get(
            scenarios, "music_category"
        )
    index.upsert(
        _find_changed_categories(classified, titles)
        .withColumns(updated_columns)
        .select(*stored.columns)
    )


@report
def reclassify_after_chart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and correct the uploads whose music category has gone stale with the newly delivered charts."""
    chart_updates, markets = read_tables(spark, data_dir, "chart_updates", "markets")
    table = upsert_classified_uploads(
        read_classified_uploads(spark, data_dir),
        output_path(spark, "classified-uploads"),
    )
    accepted = filter_accepted_records(parse_chart_lines(chart_updates))
    records = materialized(
        accepted.select("line_no", "spotify_id", "name", "country", "snapshot_date")
    )
    return reclassify(table, current_titles(records, markets))
