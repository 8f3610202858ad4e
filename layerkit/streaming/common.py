"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files that grow as data lands (a landing
log). Sinks are written from ``foreachBatch`` into per-batch folders named
by the micro-batch id and overwritten on replay, so a batch re-run after a
failure or restart replaces its own output instead of adding to it. Progress
lives in the query's checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, or one file of it.

    A path naming one file streams that file only (its folder is watched
    with a name filter), so a single stored table can feed a stream too.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def batch_writer(out_root: str, partition_cols: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out_root/batch=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_cols:
            w = w.partitionBy(*partition_cols)
        w.parquet(f"{out_root}/batch={batch_id}")
    return write


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None],
                  name: str | None = None) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_batches(spark: SparkSession, out_root: str, schema: StructType) -> DataFrame:
    """All per-batch outputs written so far (empty when none)."""
    if not _is_dir(spark, out_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", out_root).parquet(f"{out_root}/batch=*") \
        .select(*schema.fieldNames())
