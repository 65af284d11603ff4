"""A streaming source that tails a single append-only text file.

Spark's file source reads each file only once. This source tracks a byte offset instead, and splits
newly appended data into byte ranges that tasks read in parallel. A line is emitted only after its
trailing newline has been written.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tunelift.storage import folders

_BLOCK_BYTES = 2**20
_LINES_PER_BATCH = 10_000


def tail_file(
    spark: SparkSession, path: str, task_bytes: int = 128 * 2**20
) -> DataFrame:
    """Stream each ``line`` of a file with its starting byte offset as ``position``. The file need not exist yet."""
    spark.dataSource.register(GrowingFileDataSource)
    uri = folders.qualified_uri(spark, path)
    lines = (
        spark.readStream.format(GrowingFileDataSource.name())
        .options(uri=uri, task_bytes=task_bytes)
        .load()
    )
    return lines.withColumn("line", F.make_valid_utf8(F.col("line").cast("string")))


class GrowingFileDataSource(DataSource):
    """The streaming data source used by ``tail_file``."""

    @classmethod
    def name(cls) -> str:
        return "growing_file"

    def schema(self) -> str:
        return "position bigint, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _LineReader(self.options["uri"], int(self.options["task_bytes"]))


@dataclass
class _ByteRange(InputPartition):
    start: int
    end: int


@dataclass
class _LineReader(DataSourceStreamReader):
    uri: str
    task_bytes: int

    def initialOffset(self) -> dict:
        return {"bytes": 0}

    def latestOffset(self) -> dict:
        try:
            with self._open() as file:
                return {"bytes": _end_of_last_line(file)}
        except FileNotFoundError:
            return self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[_ByteRange]:
        start_byte = start["bytes"]
        end_byte = end["bytes"]
        if end_byte < start_byte:
            raise ValueError(
                f"{self.uri} is now shorter than the {start_byte} bytes that were read from it"
            )
        return [
            _ByteRange(pos, min(pos + self.task_bytes, end_byte))
            for pos in range(start_byte, end_byte + 1, self.task_bytes)
        ]

    def read(self, partition: _ByteRange) -> Iterator[pa.RecordBatch]:
        with self._open() as file:
            for batch in batched(_lines_starting_in(file, partition), _LINES_PER_BATCH):
                positions, lines = zip(*batch)
                yield pa.record_batch(
                    {
                        "position": pa.array(positions),
                        "line": pa.array(lines, pa.binary()),
                    }
                )

    def _open(self) -> io.BufferedReader:
        file_system, path = FileSystem.from_uri(self.uri)
        return io.BufferedReader(file_system.open_input_file(path), _BLOCK_BYTES)


def _end_of_last_line(file: io.BufferedReader) -> int:
    for block_start in reversed(range(0, file.seek(0, io.SEEK_END), _BLOCK_BYTES)):
        file.seek(block_start)
        if line_end := file.read(_BLOCK_BYTES).rfind(b"\n") + 1:
            return block_start + line_end
    return 0


def _lines_starting_in(
    file: io.BufferedReader, byte_range: _ByteRange
) -> Iterator[tuple[int, bytes]]:
    position = (
        file.seek(byte_range.start - 1) + len(file.readline())
        if byte_range.start
        else 0
    )
    while position < byte_range.end:
        line = file.readline()
        if not line:
            raise EOFError(
                f"the file ends at byte {position}, before lines that it once held"
            )
        yield position, line.rstrip(b"\r\n")
        position += len(line)
