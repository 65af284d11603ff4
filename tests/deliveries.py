"""Helpers for feeding tables to a streaming job in batches, with simulated crashes in between."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunelift.sources.tables import stream_table, table_path
from tunelift.streaming.running import RunningJob

NUM_BATCHES = 3


class IncrementalSource:
    """A directory of tables populated in three batches. Rows are interleaved across batches, so most arrive late."""

    def __init__(self, spark: SparkSession, source_dir: str, folder: Path):
        self.spark = spark
        self.source_dir = source_dir
        self.data_dir = folder / "tables"
        self.job_dir = str(folder / "job")
        self.names = []

    def stream(self, table_name: str) -> DataFrame:
        self.names.append(table_name)
        Path(table_path(self.data_dir, table_name)).mkdir(parents=True)
        return stream_table(self.spark, str(self.data_dir), table_name)

    def piece(self, table_name: str, batch_index: int):
        rows = pq.read_table(table_path(self.source_dir, table_name))
        return rows.take(list(range(batch_index, rows.num_rows, NUM_BATCHES)))

    def deliver(self, batch_index: int) -> None:
        for table_name in self.names:
            self.land(table_name, self.piece(table_name, batch_index))

    def land(self, table_name: str, rows: pa.Table) -> None:
        """Atomically add a Parquet file to a table."""
        table_dir = Path(table_path(self.data_dir, table_name))
        pq.write_table(rows, table_dir / ".landing")
        (table_dir / ".landing").rename(
            table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet"
        )

    def run_with_restarts(self, start_job: Callable[..., RunningJob], *args) -> None:
        """Run a job once per batch, simulating a crash between the second batch's write and its checkpoint commit."""
        for batch_index in range(NUM_BATCHES):
            self.deliver(batch_index)
            start_job(*args, self.job_dir, interval=None).wait()
            if batch_index == 1:
                delete_checkpoint_commit(Path(self.job_dir), 1)


def delete_checkpoint_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files from each query's checkpoint to simulate a crash just before the commit."""
    commit_files = [
        path
        for name in (batch_id, f".{batch_id}.crc")
        for path in job_dir.glob(f"*/commits/{name}")
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
