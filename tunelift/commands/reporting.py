"""Commands that write reports and dashboard panels to Parquet or the console."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelift.catalog import all_reports
from tunelift.commands.addresses import index_at
from tunelift.models.training import MODEL_DIR_CONFIG_KEY
from tunelift.plans.dashboards.predictions import DashboardFilter, aggregate_panels
from tunelift.session import session_settings
from tunelift.storage.workspace import OUTPUT_FOLDER_CONFIG_KEY


def report(
    spark: SparkSession,
    name: str,
    data: str,
    models: str | None = None,
    job: str | None = None,
    output: str | None = None,
) -> None:
    """Run a report on the input tables and write it to a new Parquet directory or show its first rows."""
    path_configs = {MODEL_DIR_CONFIG_KEY: models, OUTPUT_FOLDER_CONFIG_KEY: job}
    with session_settings(
        spark, {key: path for key, path in path_configs.items() if path}
    ):
        _write_or_show(all_reports()[name](spark, data), output)


def dashboard(
    spark: SparkSession,
    index: str,
    since: date | None = None,
    until: date | None = None,
    channels: Collection[str] | None = None,
    music: Collection[int] | None = None,
    subscribers: int = 0,
    output: str | None = None,
) -> None:
    """Aggregate the indexed uploads that match the filters into the prediction and trend panels."""
    filters = DashboardFilter(since, until, channels, music, subscribers)
    panels = aggregate_panels(index_at(spark, index).read(), filters)
    _write_or_show(panels.orderBy("panel", "position", "bucket"), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


COMMANDS = (report, dashboard)
