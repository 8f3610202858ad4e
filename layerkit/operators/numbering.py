"""Key generation: dense sequence numbers and unique ids.

A dense row number over a global order is usually written as
``row_number().over(Window.orderBy(...))``, which moves every row into one
task. Here the rows are range-partitioned and sorted once, numbered inside
each partition, and offset by the counts of the partitions before it. Only
the per-partition counts (one row per partition, bounded by the partition
count) are broadcast. The sorted rows are checkpointed to the shared
checkpoint folder first, so both passes see the same partition boundaries
and a lost executor cannot reshuffle them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.functions.keys import padded_code
from layerkit.sources.tables import path_exists
from layerkit.workspace import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (ties would make numbering arbitrary).
    The numbers are exactly 1..N whatever the partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + local + 1).alias(name),
    )
    return out


def sequence_key(df: DataFrame, order: Sequence[Column], name: str = "seq_id", width: int = 4,
                 partitions: int | None = None) -> DataFrame:
    """Dense sequence written as a zero-padded key (at least ``width`` digits)."""
    numbered = dense_sequence(df, order, "_seq", partitions)
    return numbered.select(padded_code("_seq", width).alias(name), *df.columns)


def text_keys(texts: DataFrame, path: str) -> DataFrame:
    """Lasting integer keys of texts: ``text``, ``text_key``.

    The table at ``path`` keeps the keys of earlier runs; texts that it lacks
    are added to it with the next numbers, in text order. NULL gets no key.
    """
    spark = texts.sparkSession
    new = texts.select(F.col(texts.columns[0]).alias("text")).filter("text is not null").distinct()
    known = 0
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        known = stored.agg(F.max("text_key")).first()[0] or 0
        new = new.join(stored, "text", "left_anti")
    numbered = dense_sequence(new, [F.col("text")], "_n")
    numbered.select("text", (F.col("_n") + known).cast("int").alias("text_key")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def unique_ids(df: DataFrame, name: str = "ID", start: int = 1000) -> DataFrame:
    """Add a unique 64-bit id at or above ``start``; not contiguous.

    ``monotonically_increasing_id`` is computed inside each task without
    any shuffle; values depend on the partitioning, uniqueness does not.
    """
    return df.select((F.lit(start).cast("bigint") + F.monotonically_increasing_id()).alias(name), *df.columns)
