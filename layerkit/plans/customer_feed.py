"""A lasting feed of customer changes, derived from successive full snapshots.

Beside the feed lies the kept state of every loaded snapshot. A run reads only its
own snapshot and the stored state before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.plans.customers import SOURCE_COLUMNS
from layerkit.sources.tables import path_exists, read_table
from layerkit.workspace import new_run_dir

# Compared attributes, in alphabetical order.
ATTRIBUTES = ["datetime_updated", "email", "first_name"]
STATE_DDL = "customer_id bigint, datetime_updated timestamp, email string, first_name string"
FEED_DDL = ("customer_id bigint, change string, email string, first_name string, datetime_updated timestamp, "
            "changed_fields array<string>, snapshot_date date")
FEED_COLUMNS = ["snapshot_date", "customer_id", "change", "email", "first_name", "datetime_updated", "changed_fields"]


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per customer that differs between two states; NULL equals only NULL.

    Both have one row per customer. INSERT and UPDATE carry the new values, DELETE the
    last ones; UPDATE also names the attributes that differ.
    """
    old, new = (s.select("customer_id", F.struct(*ATTRIBUTES).alias(name)) for s, name in ((before, "old"), (after, "new")))
    fields = F.array_compact(F.array(*[F.when(~F.col(f"old.{a}").eqNullSafe(F.col(f"new.{a}")), F.lit(a)) for a in ATTRIBUTES]))
    change = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").when(F.size(fields) > 0, "UPDATE")
    both = old.join(new, "customer_id", "full_outer").withColumn("change", change).filter(F.col("change").isNotNull())
    return both.select("customer_id", "change", F.coalesce("new", "old").alias("row"),
                       F.when(F.col("change") == "UPDATE", fields).alias("changed_fields")) \
        .select("customer_id", "change", "row.email", "row.first_name", "row.datetime_updated", "changed_fields")


def load_snapshot(snapshot: DataFrame, day: dt.date, before: dt.date | None, root: str) -> None:
    """Add one snapshot's changes to the feed, replacing those of an earlier load of the same day.

    ``before`` is the previous snapshot's date. Of a customer's repeated rows the latest
    counts, then the greatest texts. Rows without a customer are set aside.
    """
    spark = snapshot.sparkSession
    part = f"snapshot_date={day.isoformat()}"
    snapshot.filter("customer_id is null").write.mode("overwrite").parquet(f"{root}/rejects/{part}")
    best = F.max(F.struct(*ATTRIBUTES)).alias("best")
    snapshot.filter("customer_id is not null").groupBy("customer_id").agg(best).select("customer_id", "best.*") \
        .write.mode("overwrite").parquet(f"{root}/states/{part}")

    def state(date: dt.date) -> DataFrame:
        return spark.read.schema(STATE_DDL).parquet(f"{root}/states/snapshot_date={date.isoformat()}")

    earlier = state(before) if before else spark.createDataFrame([], STATE_DDL)
    changes_between(earlier, state(day)).write.mode("overwrite").parquet(f"{root}/feed/{part}")
    spark.createDataFrame([(day,)], "snapshot_date date").coalesce(1).write.mode("append").parquet(f"{root}/finished")


def customer_change_feed(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load all snapshots in date order into the change feed.

    With the ``state_dir`` of an earlier run, only snapshots after the last finished one are read.
    """
    root = state_dir or new_run_dir(spark, "customer_change_feed")
    snapshots = read_table(spark, base_dir, "customer_snapshot")
    # One value per snapshot: the list of steps, not the data.
    days = sorted(r.snapshot_date for r in snapshots.select("snapshot_date").distinct().collect())
    last = spark.read.parquet(f"{root}/finished").agg(F.max("snapshot_date")).first()[0] if path_exists(spark, f"{root}/finished") else None
    for day in days:
        if last is None or day > last:
            load_snapshot(snapshots.filter(F.col("snapshot_date") == F.lit(day)).select(*SOURCE_COLUMNS), day, last, root)
            last = day
    if last is None:
        return spark.createDataFrame([], FEED_DDL).select(*FEED_COLUMNS)
    return spark.read.schema(FEED_DDL).parquet(f"{root}/feed").select(*FEED_COLUMNS)


# ---- reference SQL (DuckDB); tables are views by name -------------------------------

CUSTOMER_CHANGES_SQL = """
WITH d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
           FROM (SELECT DISTINCT snapshot_date FROM customer_snapshot)),
s AS (SELECT * FROM customer_snapshot WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY datetime_updated DESC NULLS LAST,
                                 email DESC NULLS LAST, first_name DESC NULLS LAST) = 1),
n AS (SELECT s.*, d.prev FROM s JOIN d USING (snapshot_date)),
o AS (SELECT s.*, d.snapshot_date AS next FROM s JOIN d ON d.prev = s.snapshot_date)
SELECT coalesce(n.snapshot_date, o.next) AS snapshot_date, coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'INSERT' WHEN n.customer_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
       CASE WHEN n.customer_id IS NULL THEN o.email ELSE n.email END AS email,
       CASE WHEN n.customer_id IS NULL THEN o.first_name ELSE n.first_name END AS first_name,
       CASE WHEN n.customer_id IS NULL THEN o.datetime_updated ELSE n.datetime_updated END AS datetime_updated,
       CASE WHEN n.customer_id IS NOT NULL AND o.customer_id IS NOT NULL THEN list_filter([
              CASE WHEN n.datetime_updated IS DISTINCT FROM o.datetime_updated THEN 'datetime_updated' END,
              CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
              CASE WHEN n.first_name IS DISTINCT FROM o.first_name THEN 'first_name' END], lambda x: x IS NOT NULL) END AS changed_fields
FROM n FULL JOIN o ON o.next = n.snapshot_date AND o.customer_id = n.customer_id
WHERE n.customer_id IS NULL OR o.customer_id IS NULL OR n.email IS DISTINCT FROM o.email
   OR n.first_name IS DISTINCT FROM o.first_name OR n.datetime_updated IS DISTINCT FROM o.datetime_updated
"""
