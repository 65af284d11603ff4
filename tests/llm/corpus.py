"""Synthetic texts, helpers and reference implementations shared by the corpus tests."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import create_df, records
from tunelift.definitions import build_definition_sql
from tunelift.llm.tables import CORPUS_TABLES
from tunelift.sources.tables import table_path


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo be du fi go"
) -> str:
    """Generate text from random words of one to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Synthetic edge cases: null, no words, no letters, unusual whitespace and characters, duplicates, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 34 = 46 !?",
    "  Two  spaces,\ta tab\r\nand a no-break space too.  ",
    "ÉCOLE İstanbul ΟΔΟΣ é ́ ﬁ ① \x00 \x1c\x85",
    "日本語のテキストです。🙂👩‍👩‍👧 𝒳",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <0x41> it's 'S",
    "same " * 40,
    "same " * 40,
    "ab" * 700,
    prose(0, 60_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add wrongly typed columns whose names collide with an operator's own columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*column_names, "with.dot")}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dictionary keyed by id."""
    return {row[key]: row for row in records(df)}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a corpus table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in (
            table for table in CORPUS_TABLES if table in build_definition_sql(name)
        ):
            connection.register(table, pq.read_table(table_path(data_dir, table)))
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def words_of(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words, lowercasing only A to Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the lowest node id in each node's connected component."""
    roots = list(range(n_nodes))
    for src, dst in edges:
        if roots[src] != roots[dst]:
            low, high = sorted((roots[src], roots[dst]))
            roots = [low if root == high else root for root in roots]
    return roots
