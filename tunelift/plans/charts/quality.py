"""Data quality checks for the chart dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import parse_date
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import checkpointed

_DEFECT_COLUMNS = ("n_without_id", "n_without_rank", "n_repeats", "n_missing_ranks")


def check_chart_quality(chart_entries: DataFrame) -> DataFrame:
    """Count defects per country and day across the dataset's date range, including days with no chart."""
    entries = chart_entries.withColumn(
        "day", F.unix_date(parse_date("snapshot_date"))
    ).dropna(subset=["country", "day"])
    valid_rank = F.when(F.col("daily_rank") >= 1, F.col("daily_rank"))
    chart_stats = checkpointed(
        entries.groupBy("country", "day").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("spotify_id")).alias("n_without_id"),
            F.count_if(F.isnull(valid_rank)).alias("n_without_rank"),
            (F.count("spotify_id") - F.count_distinct("spotify_id")).alias("n_repeats"),
            (F.max(valid_rank) - F.count_distinct(valid_rank)).alias("n_missing_ranks"),
        )
    )
    first_day, last_day = (
        F.lit(day).cast("int")
        for day in chart_stats.agg(F.min("day"), F.max("day")).first()
    )
    date_spine = (
        chart_stats.select("country")
        .distinct()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
    )
    counts = date_spine.join(chart_stats, ["country", "day"], "left").select(
        "country",
        F.date_from_unix_date("day").alias("snapshot_date"),
        *(zero_if_null(name).alias(name) for name in ("n_rows", *_DEFECT_COLUMNS)),
    )
    return counts.withColumn(
        "is_clean", (F.col("n_rows") > 0) & (F.greatest(*_DEFECT_COLUMNS) == 0)
    )


@report
def chart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day of chart data for missing charts, missing ranks, duplicate songs and null IDs."""
    return check_chart_quality(read_table(spark, data_dir, "chart_entries"))
