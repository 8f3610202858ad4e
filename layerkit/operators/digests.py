"""Finding what differs between two stored copies of a table without reading all of it.

Rows are stored in buckets by key, and every bucket has a digest: its number of
rows and the sum of their hashes, which the order of rows does not change. Two
copies are compared by their digests first. Only buckets whose digests differ are
read, so a comparison costs as much as what has changed, not as much as the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.sinks import rebalanced

BUCKETS = 256


def _row_hash(columns: Sequence[str]) -> Column:
    """A hash of the whole row; NULLs count, since Spark's own hash passes over them."""
    values = [F.col(c) for c in columns]
    return F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(20,0)")


def store_with_digests(df: DataFrame, keys: Sequence[str], path: str, buckets: int = BUCKETS) -> None:
    """Store ``df`` in buckets of ``keys`` under ``path``, with a digest for each bucket.

    Copies to be compared need the same keys and number of buckets. Columns may
    have any type but map.
    """
    columns = df.columns
    rebalanced(df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))), "_bucket") \
        .write.partitionBy("_bucket").parquet(f"{path}/rows")
    stored = df.sparkSession.read.schema(f"{_ddl(df)}, _bucket bigint").parquet(f"{path}/rows")
    digest = F.struct(F.count("*").alias("n"), F.sum(_row_hash(columns)).alias("hashes"))
    stored.groupBy("_bucket").agg(digest.alias("digest")).coalesce(1).write.parquet(f"{path}/digests")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def differing_buckets(spark: SparkSession, before: str, after: str) -> list[int]:
    """Numbers of the buckets that are not the same in both copies; at most one per bucket reaches the driver."""
    old, new = (spark.read.parquet(f"{path}/digests").withColumnRenamed("digest", name) for path, name in ((before, "old"), (after, "new")))
    differ = old.join(new, "_bucket", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    return sorted(r[0] for r in differ.select("_bucket").collect())


def stored_differences(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Rows that the two copies do not hold equally often, with ``copies_before`` and ``copies_after``.

    NULLs are equal to each other. A changed row appears as it was and as it is.
    """
    buckets = differing_buckets(spark, before, after)
    old, new = (spark.read.parquet(f"{path}/rows").filter(F.col("_bucket").isin(buckets)).drop("_bucket") for path in (before, after))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = old.select("*", one.alias("_old"), none.alias("_new")).unionByName(new.select("*", none.alias("_old"), one.alias("_new")))
    return both.groupBy(*old.columns).agg(F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after")) \
        .filter("copies_before != copies_after")
