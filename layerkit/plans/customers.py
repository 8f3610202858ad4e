"""Customer dimension: timestamped type-2 history merged from full snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.times import utc
from layerkit.operators import history, sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.plans import defaults
from layerkit.sources.tables import path_exists, read_table
from layerkit.workspace import new_namespace, new_run_dir

SOURCE_COLUMNS = ["customer_id", "email", "first_name", "datetime_updated"]
DIM_COLUMNS = [*SOURCE_COLUMNS, "valid_from", "valid_to", "is_current", "is_active"]
DIM_DDL = ("customer_id bigint, email string, first_name string, datetime_updated timestamp, "
           "valid_from timestamp, valid_to timestamp, is_current boolean, is_active boolean")


def dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dim_customer").select(*DIM_COLUMNS)


def snapshot(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Rows of one snapshot date (default: the latest)."""
    snaps = read_table(spark, base_dir, "customer_snapshot")
    day = snapshot_date or defaults.latest_value(snaps, "snapshot_date")
    return snaps.filter(F.col("snapshot_date") == F.lit(day)).select(*SOURCE_COLUMNS)


def changed_rows(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Snapshot rows strictly newer than their customer's current dimension row."""
    return history.changed_rows(snapshot(spark, base_dir, snapshot_date), dimension(spark, base_dir))


def soft_delete_missing(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Dimension rows with customers missing from the snapshot marked inactive."""
    return history.soft_delete_missing(dimension(spark, base_dir), snapshot(spark, base_dir, snapshot_date))


def stage_scd2_source(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """The merge input: keyed source rows plus changed rows with a NULL key."""
    return history.stage_merge_source(snapshot(spark, base_dir, snapshot_date), dimension(spark, base_dir))


def merge_snapshot(dim: DataFrame, snap: DataFrame, close_missing_at: Column | None = None) -> DataFrame:
    """One full-snapshot merge; repeated keys keep their latest row."""
    return history.scd2_merge(dim, history.latest_customer_rows(snap),
                              close_missing_at=close_missing_at).select(*DIM_COLUMNS)


def write_dimension(df: DataFrame, lake: Lakehouse, root: str, label: str) -> str:
    """Stage the full next state, then replace the table, partitioned by ``is_current``."""
    table, path = lake.table("silver", "dim_customer"), lake.path("silver", "dim_customer")
    sinks.replace_staged(df, table, path, f"{root}/staging/{label}", "is_current")
    return table


def customer_scd2_merge(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Merge the latest full snapshot into the customer dimension.

    Source rows with a NULL customer id are set aside in a reject folder.
    """
    root = new_run_dir(spark, "customer_scd2_merge")
    lake = Lakehouse(spark, root, new_namespace("lk"))
    snap = snapshot(spark, base_dir, snapshot_date)
    snap.filter(F.col("customer_id").isNull()).write.mode("overwrite").parquet(f"{root}/rejected/null_keys")
    table = write_dimension(merge_snapshot(dimension(spark, base_dir), snap), lake, root, "merge")
    return spark.table(table).select(*DIM_COLUMNS)


def customer_departures_close(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None,
                              closing_time: dt.datetime | None = None) -> DataFrame:
    """Merge a full snapshot and end the open versions of customers who left it.

    They end at ``closing_time``, by default the start of the snapshot's day in
    UTC. Versions that have ended keep their end, so a later rerun changes nothing.
    """
    root = new_run_dir(spark, "customer_departures_close")
    day = snapshot_date or defaults.latest_value(read_table(spark, base_dir, "customer_snapshot"), "snapshot_date")
    end = F.lit(utc(closing_time or dt.datetime.combine(day, dt.time(), dt.timezone.utc))).cast("timestamp")
    merged = merge_snapshot(dimension(spark, base_dir), snapshot(spark, base_dir, day), end)
    table = write_dimension(merged, Lakehouse(spark, root, new_namespace("lk")), root, "departures")
    return spark.table(table).select(*DIM_COLUMNS)


def customer_history_rebuild(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply every snapshot in date order, each as a full-snapshot merge.

    The dimension is persisted after each snapshot together with a ledger
    of applied dates; a restart with the same ``state_dir`` resumes after
    the last applied snapshot. Persisting also cuts the lineage, so each
    step's plan stays one merge deep.
    """
    root = state_dir or new_run_dir(spark, "customer_history_rebuild")
    snaps = read_table(spark, base_dir, "customer_snapshot")
    # One row per snapshot date: the list of steps, not the data.
    dates = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    ledger = f"{root}/ledger"
    applied = {r[0] for r in spark.read.parquet(ledger).collect()} if path_exists(spark, ledger) else set()
    current_path = None
    for d in dates:
        if d in applied:
            current_path = f"{root}/steps/{d.isoformat()}"
    dim = (spark.read.schema(dimension(spark, base_dir).schema).parquet(current_path)
           if current_path else dimension(spark, base_dir))
    for d in dates:
        if d in applied:
            continue
        step = merge_snapshot(dim, snaps.filter(F.col("snapshot_date") == F.lit(d)).select(*SOURCE_COLUMNS))
        path = f"{root}/steps/{d.isoformat()}"
        step.write.mode("overwrite").partitionBy("is_current").parquet(path)
        spark.createDataFrame([(d,)], "snapshot_date date").write.mode("append").parquet(ledger)
        dim = spark.read.schema(step.schema).parquet(path).select(*DIM_COLUMNS)
    return dim.select(*DIM_COLUMNS)


def cosmetic_email_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot emails equal to the current dimension email up to case and spaces."""
    snaps = read_table(spark, base_dir, "customer_snapshot").filter(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    cur = dimension(spark, base_dir).filter(F.col("is_current")).select(
        "customer_id", F.col("email").alias("current_email"), F.col("datetime_updated").alias("_dts"))
    j = snaps.join(cur, "customer_id")
    snap_norm = F.lower(F.trim(F.col("email")))
    cur_norm = F.lower(F.trim(F.col("current_email")))
    hit = (F.col("email") != F.col("current_email")) & (snap_norm == cur_norm)
    return j.filter(hit).select(
        "customer_id", "snapshot_date", F.col("email").alias("snapshot_email"), "current_email",
        F.coalesce(F.col("datetime_updated") == F.col("_dts"), F.lit(False)).alias("same_time"))


def scd2_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys that break type-2 history rules, one row per issue."""
    return history.integrity_issues(dimension(spark, base_dir))


def customer_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime = defaults.AS_OF_TIME) -> DataFrame:
    """Each customer's version valid at ``instant``."""
    rows = history.as_of(dimension(spark, base_dir), F.lit(utc(instant)).cast("timestamp"))
    return rows.select("customer_id", "email", "first_name", "valid_from", "is_active")


def insert_rows_by_position(spark: SparkSession, base_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Insert new customers into a declared dimension table by column position."""
    lake = Lakehouse(spark, new_run_dir(spark, "insert_rows_by_position"), new_namespace("lk"))
    table, path = lake.table("silver", "dim_customer"), lake.path("silver", "dim_customer")
    sinks.declare_table(spark, table, DIM_DDL, path, ["is_current"])
    order = spark.table(table).columns
    sinks.insert_by_position(dimension(spark, base_dir).select(*order), table)
    src = snapshot(spark, base_dir, snapshot_date).filter(F.col("customer_id").isNotNull())
    new = src.join(dimension(spark, base_dir).select("customer_id").distinct(), "customer_id", "left_anti")
    values = {"valid_from": F.col("datetime_updated"), "valid_to": F.lit(None).cast("timestamp"),
              "is_current": F.lit(True), "is_active": F.lit(True)}
    rows = new.select(*[values.get(c, F.col(c)).alias(c) for c in order])
    sinks.insert_by_position(rows, table)
    return spark.table(table).select(*DIM_COLUMNS)


# ---- reference SQL (DuckDB) for the jobs above; tables are views by name -------------

_LATEST_SNAPSHOT = """
snap AS (SELECT customer_id, email, first_name, datetime_updated FROM customer_snapshot
         WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot))
"""

CHANGED_CUSTOMER_ROWS_SQL = f"""
WITH {_LATEST_SNAPSHOT}
SELECT s.customer_id, s.email, s.first_name, s.datetime_updated
FROM snap s JOIN dim_customer d ON d.customer_id = s.customer_id AND d.is_current
     AND d.datetime_updated < s.datetime_updated
"""

SOFT_DELETED_CUSTOMERS_SQL = f"""
WITH {_LATEST_SNAPSHOT}, keys AS (SELECT DISTINCT customer_id FROM snap WHERE customer_id IS NOT NULL)
SELECT d.customer_id, d.email, d.first_name, d.datetime_updated, d.valid_from, d.valid_to, d.is_current,
       CASE WHEN k.customer_id IS NULL THEN false ELSE d.is_active END AS is_active
FROM dim_customer d LEFT JOIN keys k ON k.customer_id = d.customer_id
"""

STAGED_MERGE_SOURCE_SQL = f"""
WITH {_LATEST_SNAPSHOT}, src AS (SELECT * FROM snap)
SELECT customer_id AS join_key, customer_id, email, first_name, datetime_updated FROM src
UNION ALL
SELECT NULL::BIGINT, s.customer_id, s.email, s.first_name, s.datetime_updated
FROM src s JOIN dim_customer d ON d.customer_id = s.customer_id AND d.is_current
     AND d.datetime_updated < s.datetime_updated
"""

CUSTOMER_MERGE_SQL = f"""
WITH {_LATEST_SNAPSHOT},
s AS (SELECT customer_id, email, first_name, datetime_updated FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY datetime_updated DESC NULLS LAST,
                                     email DESC NULLS LAST, first_name DESC NULLS LAST) AS rn
        FROM snap WHERE customer_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT d.*, s.customer_id AS s_id, s.datetime_updated AS s_ts,
             coalesce(d.is_current AND d.datetime_updated < s.datetime_updated, false) AS closes
      FROM dim_customer d LEFT JOIN s ON s.customer_id = d.customer_id)
SELECT customer_id, email, first_name, datetime_updated, valid_from,
       CASE WHEN closes THEN s_ts ELSE valid_to END AS valid_to,
       CASE WHEN closes THEN false ELSE is_current END AS is_current,
       CASE WHEN s_id IS NULL THEN false ELSE is_active END AS is_active
FROM j
UNION ALL
SELECT s.customer_id, s.email, s.first_name, s.datetime_updated, s.datetime_updated, NULL, true, true
FROM s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = s.customer_id)
   OR EXISTS (SELECT 1 FROM j WHERE j.customer_id = s.customer_id AND j.closes)
"""

COSMETIC_EMAIL_SQL = """
SELECT s.customer_id, s.snapshot_date, s.email AS snapshot_email, d.email AS current_email,
       coalesce(s.datetime_updated = d.datetime_updated, false) AS same_time
FROM customer_snapshot s JOIN dim_customer d ON d.customer_id = s.customer_id AND d.is_current
WHERE s.customer_id IS NOT NULL AND s.email IS NOT NULL AND s.email <> d.email
  AND lower(trim(s.email)) = lower(trim(d.email))
"""

INTEGRITY_ISSUES_SQL = """
WITH d AS (SELECT *, row_number() OVER () AS rid FROM dim_customer),
k AS (SELECT customer_id,
             count(*) FILTER (WHERE is_current) AS cur,
             bool_or(NOT is_current AND valid_to IS NULL) AS open_closed,
             bool_or(is_current AND valid_to IS NOT NULL) AS closed_current,
             bool_or(coalesce(valid_to <= valid_from, false)) AS bad,
             count(DISTINCT is_active) > 1 AS mixed
      FROM d GROUP BY customer_id),
sp AS (SELECT * FROM d WHERE valid_from IS NOT NULL AND NOT coalesce(valid_to <= valid_from, false)),
ov AS (SELECT DISTINCT a.customer_id FROM sp a JOIN sp b
       ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.rid <> b.rid
       AND a.valid_from < coalesce(b.valid_to, TIMESTAMPTZ '9999-12-31 23:59:59+00')
       AND b.valid_from < coalesce(a.valid_to, TIMESTAMPTZ '9999-12-31 23:59:59+00'))
SELECT customer_id, 'NO_CURRENT' AS issue FROM k WHERE cur = 0
UNION ALL SELECT customer_id, 'MANY_CURRENT' FROM k WHERE cur > 1
UNION ALL SELECT customer_id, 'OPEN_CLOSED' FROM k WHERE open_closed
UNION ALL SELECT customer_id, 'CLOSED_CURRENT' FROM k WHERE closed_current
UNION ALL SELECT customer_id, 'BAD_INTERVAL' FROM k WHERE bad
UNION ALL SELECT customer_id, 'MIXED_ACTIVE' FROM k WHERE mixed
UNION ALL SELECT customer_id, 'OVERLAP' FROM ov
"""

CUSTOMER_AS_OF_SQL = """
SELECT customer_id, email, first_name, valid_from, is_active FROM dim_customer
WHERE valid_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' < valid_to)
"""

INSERTED_BY_POSITION_SQL = f"""
WITH {_LATEST_SNAPSHOT}
SELECT customer_id, email, first_name, datetime_updated, valid_from, valid_to, is_current, is_active
FROM dim_customer
UNION ALL
SELECT customer_id, email, first_name, datetime_updated, datetime_updated, NULL, true, true
FROM snap s WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = s.customer_id)
"""
