"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerkit.workspace import new_run_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str, compression: str | None = None, keep_shuffles: bool = True) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a new folder in the shared one; return what reads it, and the folder.

    Later steps then start from files that outlive any executor, and large
    join inputs become plain scans whose skewed keys Spark can split. Without
    ``keep_shuffles`` Spark drops the shuffle files of the write as soon as it
    ends; ``df`` must then come from stored tables only.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    try:
        if not keep_shuffles:
            spark.conf.set(SHUFFLE_CLEANUP, "true")
        df.write.parquet(path, compression=compression)
    finally:
        if not keep_shuffles:
            spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def saved(df: DataFrame, label: str, **options) -> DataFrame:
    """Like :func:`stored`, for tables that are kept."""
    return stored(df, label, **options)[0]


def discard(spark: SparkSession, *paths: str) -> None:
    """Remove folders that :func:`stored` made in this run, once nothing reads them any more."""
    for path in paths:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
