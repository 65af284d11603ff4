"""Write a corpus as range-coded token ids, and read it back.

The output is a directory of Parquet files, so Spark commits it as a unit on any file system. Each row is a
block of complete documents that can be validated and decoded independently:

    part      the ``doc_id`` range partition, and hence the file, that the block belongs to
    offset    the number of token ids in the partition's earlier blocks
    n_ids     the number of token ids in the block
    doc_ids   the block's document ids, in ascending order
    lengths   the number of token ids in each document
    payload   the token ids, in the format described in ``range_coder``
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelift.llm.batches import (
    to_list_array,
    value_lengths,
    lengths_to_offsets,
    split_batches,
)
from tunelift.llm.range_coder import decode_block, encode_block
from tunelift.llm.text_encoder import TextEncoder

BLOCK_SCHEMA = "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"

# Rows are megabytes in size, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "compression": "none",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write to a new directory in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by
    text, and null document ids sort first. A block ends with the document that brings it to at least ``block_ids``
    tokens. Invalid UTF-8 is read as U+FFFD. Only ``doc_id`` and ``text`` are read.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = broadcast_encoder.value.encode(batch["text"])
            lengths = value_lengths(ids)
            terminated_ids = to_list_array(
                np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id),
                lengths + 1,
            )
            yield batch.drop_columns("text").append_column("ids", terminated_ids)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in _regroup_into_blocks(tokenize(batches), block_ids):
            ids = pc.list_flatten(block["ids"]).to_numpy()
            block_metadata = {
                "part": block["part"][:1].combine_chunks(),
                "offset": [offset],
                "n_ids": [len(ids)],
            }
            doc_metadata = {
                "doc_ids": block["doc_id"].combine_chunks(),
                "lengths": value_lengths(block["ids"]),
            }
            list_columns = {
                name: to_list_array(values, [len(values)])
                for name, values in doc_metadata.items()
            }
            yield pa.record_batch(
                block_metadata | list_columns | {"payload": [encode_block(ids)]}
            )
            offset += len(ids)

    partitioned_df = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "part", F.spark_partition_id()
    )
    sanitized_df = sorted_df.withColumn("text", F.make_valid_utf8("text"))
    sanitized_df.mapInArrow(compress, BLOCK_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession,
    path: str,
    transform_schema: str = "token_ids array<int>",
    transform: Callable[[pa.ListArray], Sequence[pa.Array]] = lambda ids: [ids],
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and, by default, ``token_ids``.

    ``transform`` can map a block's id lists to other columns, declared in ``transform_schema``, so the ids
    never leave the worker that decodes them. Only one token count per file is shuffled. A corrupt block
    fails the read.
    """
    schema = StructType.fromDDL(f"doc_id bigint, start bigint, {transform_schema}")
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    partition_sizes = dict(sorted(blocks_df.groupBy("part").sum("n_ids").collect()))
    partition_offsets = dict(
        zip(
            partition_sizes, lengths_to_offsets(list(partition_sizes.values())).tolist()
        )
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            lengths = block["lengths"].values.to_numpy()
            starts = (
                partition_offsets[block["part"].as_py()]
                + block["offset"].as_py()
                + lengths_to_offsets(lengths)[:-1]
            )
            ids = to_list_array(decode_block(block["payload"].as_py()), lengths)
            yield pa.record_batch(
                [block["doc_ids"].values, starts, *transform(ids)], schema.names
            )

    return blocks_df.mapInArrow(decompress, schema)


def _regroup_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, emitting each as soon as it reaches ``block_ids`` ids. The last may be smaller."""
    pending, remaining = [], block_ids
    for batch in batches:
        while (offsets := lengths_to_offsets(value_lengths(batch["ids"])))[
            -1
        ] >= remaining:
            split_index = int(offsets.searchsorted(remaining))
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending = []
            remaining = block_ids
            batch = batch[split_index:]
        pending.append(batch)
        remaining -= offsets[-1]
    if remaining < block_ids:
        yield pa.Table.from_batches(pending)
