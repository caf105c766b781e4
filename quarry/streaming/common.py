"""Shared streaming plumbing: sources, first-arrival state and idempotent batch outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import input_tag, work_dir

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


#: Input of one micro-batch.
BATCH_BYTES = 64 << 30
#: Runs of changes that are merged into one.
MERGED_RUNS = 8


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed
    incrementally) unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A Parquet folder (or single file, or glob) read as a stream with a declared schema.

    A micro-batch takes files up to ``max_bytes_per_trigger`` together, so many small files make
    few batches, or ``max_files_per_trigger`` files if that is given.

    The path is used as a glob so that a table stored as one file streams too; files
    that later appear under a folder are picked up as new data.
    """
    if not any(ch in path for ch in "*?[") and _file_status(spark, path):
        # A one-character class turns the exact file name into a glob matching only it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def _file_status(spark: SparkSession, path: str):
    """Status of ``path`` if it is a single file, else None (through the Hadoop FileSystem API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath) if fs.exists(hpath) else None
    return status if status and status.isFile() else None


def progress_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder for the progress and results of the stream ``name`` over ``source``.

    A stream reads each file name once.  A table kept as one file that is replaced as a whole
    therefore gets a new folder, and is read again.
    """
    status = _file_status(spark, source)
    version = f"{source}:{status.getLen()}:{status.getModificationTime()}" if status else source
    return work_dir(spark, "streams", name, input_tag(version))


def first_arrivals(stream: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   values: Sequence[str], latest: str | None = None) -> DataFrame:
    """Per key: the smallest (order..., values...) seen so far and the batch marks.

    With ``latest``, also the greatest value of that column, as ``_latest``.

    ``current_timestamp()`` is fixed for a whole micro-batch, so ``_first_batch`` equals
    ``_last_batch`` exactly for the keys first seen in the current micro-batch.
    """
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    return (stream.withColumn("_batch", F.current_timestamp())
            .groupBy(*keys)
            .agg(F.min(F.struct(*fields)).alias("_first"),
                 F.min("_batch").alias("_first_batch"),
                 F.max("_batch").alias("_last_batch"), *([F.max(latest).alias("_latest")] if latest else [])))


def new_keys(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The keys first seen in this micro-batch, with their first-arrival values."""
    return (updates.where(F.col("_first_batch") == F.col("_last_batch"))
            .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values]))


def write_batch_output(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output under ``folder/batch=<id>``, replacing it."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def run_until_caught_up(updates: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (updates.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def live_runs(batches: int) -> list[tuple[int, int]]:
    """(last batch, number of batches) of each run of changes that is in force after so many batches.

    Every eighth batch merges the runs before it, every 64th merges those of eight batches, and so on.
    """
    runs = []
    while batches > 0:
        size = 1
        while batches % (size * MERGED_RUNS) == 0:
            size *= MERGED_RUNS
        runs.append((batches - 1, size))
        batches -= size
    return runs


def _summed(spark: SparkSession, folder: str, schema: StructType | str, runs: list[int], value: str,
            more: DataFrame | None = None) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{folder}/run={run}") for run in runs] + ([more] if more else [])
    every = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    return every.groupBy(*[c for c in every.columns if c != value]).agg(F.sum(value).cast("long").alias(value))


def add_to_totals(counts: DataFrame, folder: str, batch_id: int, value: str = "cnt") -> None:
    """Add one micro-batch's ``counts`` to the result table in ``folder``.

    A batch stores its changes only.  Now and then it merges the runs of changes before it, in such a way
    that a row is written again once for each eightfold of batches: the cost of a batch follows its own
    size and not that of the table.  A retried batch writes the same run again and counts once.
    """
    last, size = live_runs(batch_id + 1)[0]
    older = [run for run, _ in live_runs(batch_id) if run > last - size]
    _summed(counts.sparkSession, folder, counts.schema, older, value, counts).write.mode("overwrite").parquet(f"{folder}/run={last}")


def latest_totals(spark: SparkSession, folder: str, schema: str, value: str = "cnt") -> DataFrame:
    """The result table that the batches so far add up to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    newest = max((int(found.getPath().getParent().getName().split("=")[1]) for found in done), default=-1)
    return _summed(spark, folder, schema, [run for run, _ in live_runs(newest + 1)], value)
