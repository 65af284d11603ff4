"""Utilities for processing Arrow batches with NumPy in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelift.functions import ColumnOrName

MAX_SLICE_SIZE = 4 * 2**20


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the item count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(items: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive items into lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), items)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_size(values: pa.Array, size: int = MAX_SLICE_SIZE) -> list[slice]:
    """Return contiguous slices of strings or lists, each exceeding ``size`` bytes or items by at most one value."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(value_lengths(values))[:-1] // size)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying ``slice_by_size`` to ``column``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in slice_by_size(batch[column]))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema_ddl: str, *inputs: ColumnOrName
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing any of the same name, without a shuffle.

    ``func`` receives one Arrow array per input, split by ``slice_by_size`` on the first input, and returns
    the values of each new column. It is broadcast, so workers reuse it and any cache it holds across tasks.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, batches):
            for row_slice in slice_by_size(columns[0], MAX_SLICE_SIZE // 4):
                outputs = broadcast_func.value(
                    *(column[row_slice] for column in columns)
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(outputs, fields, strict=True)
                ]
                # Arrow's memory pool would otherwise retain the memory of every intermediate array.
                pa.default_memory_pool().release_unused()
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    result = F.arrow_udf(run, schema).asNondeterministic()(F.struct(*inputs))
    struct_column = schema.names[0]
    return df.withColumn(struct_column, result).withColumns(
        {name: F.col(struct_column)[name] for name in schema.names}
    )
