"""Once-per-file streaming loads of extract files dropped into a landing folder.

Structured Streaming's file source remembers which landing files it has
read (in the query's checkpoint), so a stopped and restarted query resumes
where it left off.  Two more guarantees:

* **each line once** - the keys of all lines (file and line number) are the state
  of the stream, kept by key on the executors' disks and in the checkpoint.  A
  batch looks up its own lines there and reads nothing that was loaded before.  A
  report delivered twice is loaded once, and one that lands in several parts is
  loaded whole;
* **idempotent micro-batches** - each micro-batch overwrites its own folders
  (``_batch=<id>``); a batch retried after a failure between the write and the
  checkpoint commit rewrites the same rows instead of adding them again.

``<work>/lines`` keeps the new lines as they came, ``<work>/files`` has an entry
per file and batch, and ``<work>/rows`` is the target.  Only row-wise work
(parsing, lookups, filters) and partial sums run inside the stream; numbering and
texts that need a whole run stay in the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame, int], DataFrame]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",  # a batch saves the keys it adds, not all so far
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # counting looks up every key once more
}


def batch_writer(transform: Transform, file_col: str, work_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a once-per-file load."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = f"{work_dir}/lines/_batch={batch_id}"
        batch.write.mode("overwrite").parquet(lines)  # the stream's state is read and changed once
        fresh = batch.sparkSession.read.schema(batch.schema).parquet(lines)
        transform(fresh, batch_id).write.mode("overwrite").parquet(f"{work_dir}/rows/_batch={batch_id}")
        files = fresh.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("lines"))
        files.write.mode("overwrite").parquet(f"{work_dir}/files/_batch={batch_id}")

    return write


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, as it holds a key for every line."""
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    transform: Transform,
    line_keys: Sequence[str],
    work_dir: str,
    max_files_per_trigger: int = 8,
) -> None:
    """Load every landing file not yet processed, then stop (``availableNow``).

    ``line_keys`` tell a line, its file first.  Call it again after new files
    land, or after a stop: progress resumes from ``<work_dir>/checkpoint``.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .dropDuplicates(list(line_keys))
    )
    with _state_on_disk(spark):
        query = (
            stream.writeStream.foreachBatch(batch_writer(transform, line_keys[0], work_dir))
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def read_target(spark: SparkSession, work_dir: str, columns: Sequence[str]) -> DataFrame:
    """The loaded rows of a once-per-file load."""
    return spark.read.parquet(f"{work_dir}/rows").select(*columns)


def loaded_files(spark: SparkSession, work_dir: str) -> DataFrame:
    """(file_name, lines): one entry per file, however often and in how many parts it came."""
    return spark.read.parquet(f"{work_dir}/files").groupBy("file_name").agg(F.sum("lines").alias("lines"))
