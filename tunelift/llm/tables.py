"""Corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tunelift.shipping import ship_package
from tunelift.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, and ship the package to the executors so they can run the operators.

    The table is expected to have at least the columns listed in ``CORPUS_TABLES``.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
