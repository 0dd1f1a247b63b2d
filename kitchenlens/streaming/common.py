"""Plumbing shared by the streaming jobs.

Each job reads a landed table as a file stream, runs with a checkpoint in the
shared checkpoint folder and writes through ``foreachBatch`` into folders keyed by
the micro-batch id. A batch that is replayed after a failure overwrites its own
folder, so a restart neither loses nor repeats output rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kitchenlens.sources.tables import SCHEMAS, table_path

BATCH_COL = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _fs_status(spark: SparkSession, path: str):
    """Hadoop file status of ``path`` (None when absent), so shared cluster storage works too."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return fs, jpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on the session's file system."""
    found = _fs_status(spark, path)
    return found is not None and found[0].getFileStatus(found[1]).isDirectory()


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds anything besides hidden and bookkeeping entries."""
    found = _fs_status(spark, path)
    if found is None:
        return False
    fs, jpath = found
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(jpath))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream of its files, with the declared schema.

    A table folder is read as it is; a table kept as one file is read through its
    parent folder with a file-name filter, since the file source watches folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def checkpoint_path(out_dir: str) -> str:
    """Where a stream writing under ``out_dir`` keeps its checkpoint."""
    return os.path.join(out_dir, "_checkpoint")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, unless the session names another store."""
    if spark.conf.get(STATE_STORE, None) not in (None, DEFAULT_STORE):
        yield
        return
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything landed so far."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows idempotently: a replay of the batch replaces them.

    Rows land under ``batch_id=<id>`` (below any ``partition_by`` folders), and
    dynamic overwrite replaces only the folders this batch writes.
    """
    from pyspark.sql import functions as F

    cols = [*(partition_by or []), BATCH_COL]
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """Everything written so far under ``path``, or None before the first batch."""
    if not has_data(spark, path):
        return None
    return spark.read.parquet(path)
