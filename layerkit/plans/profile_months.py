"""A lasting profile table that is loaded month by month and grows with its records' fields.

The table is a folder of month partitions with a text column for every payload
field ever seen. Beside it lie a catalogue, which names the column of each field,
and a list of finished months. A run knows the table from these alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.times import local_date
from layerkit.operators import sinks
from layerkit.plans.profiles import ok_lookups
from layerkit.sources.records import field_columns
from layerkit.sources.tables import path_exists
from layerkit.workspace import new_run_dir

OWN_COLUMNS = ["lookup_id", "looked_up_symbol", "first_requested_at"]


def field_catalogue(spark: SparkSession, root: str) -> dict[str, str]:
    """The column of every field in the table; fields that differ only in case have their own."""
    path = f"{root}/fields"
    return {r.field: r.column for r in spark.read.parquet(path).collect()} if path_exists(spark, path) else {}


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The whole table; months that were loaded before a column existed are NULL there."""
    columns = ["lookup_id bigint", "looked_up_symbol string", "first_requested_at timestamp",
               *[f"`{c}` string" for c in field_catalogue(spark, root).values()], "month date"]
    return spark.read.schema(", ".join(columns)).parquet(f"{root}/profiles")


def load_month(batch: DataFrame, month: dt.date, root: str) -> None:
    """Load one month's records (a map column ``record``), replacing only that month.

    Fields that the table lacks are added to the catalogue first. If the run
    stops before the rows are written, the new columns are just empty, and the
    next run loads the month again.
    """
    spark = batch.sparkSession
    known = field_catalogue(spark, root)
    # One row per distinct field name reaches the driver.
    seen = [r.field for r in batch.select(F.explode(F.map_keys("record")).alias("field")).distinct().collect()]
    added = field_columns(sorted(set(seen) - set(known)), [*OWN_COLUMNS, "month", *known.values()])
    if added:
        spark.createDataFrame(list(added.items()), "field string, column string").coalesce(1) \
            .write.mode("append").parquet(f"{root}/fields")
    columns = known | added
    rows = batch.select(*OWN_COLUMNS, *[F.col("record")[f].alias(columns[f]) for f in sorted(seen)])
    rows.write.mode("overwrite").parquet(f"{root}/profiles/month={month.isoformat()}")
    spark.createDataFrame([(month,)], "month date").coalesce(1).write.mode("append").parquet(f"{root}/finished")


def monthly_batches(lookups: DataFrame, root: str) -> DataFrame:
    """Usable lookups of the months that no earlier run has finished, stored by month of their first request (UTC)."""
    spark = lookups.sparkSession
    batches = lookups.select("lookup_id", F.col("symbol").alias("looked_up_symbol"), "first_requested_at", "record",
                             F.trunc(local_date("first_requested_at"), "month").alias("month"))
    if path_exists(spark, f"{root}/finished"):
        batches = batches.join(spark.read.parquet(f"{root}/finished").distinct(), "month", "left_anti")
    staging = new_run_dir(spark, "profile-months")
    sinks.rebalanced(batches, "month").write.partitionBy("month").parquet(staging)
    return spark.read.schema(batches.schema).parquet(staging)


def filled_fields(table: DataFrame, catalogue: dict[str, str]) -> DataFrame:
    """Per month and field: the month's records, and those where the field has a value."""
    counts = table.groupBy("month").agg(F.count("*").alias("records"), F.array(*[
        F.struct(F.lit(field).alias("field"), F.count(column).alias("filled")) for field, column in catalogue.items()])
        .alias("fields"))
    return counts.select("month", "records", F.inline("fields")).select("month", "field", "records", "filled")


def profile_monthly_loads(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load all usable lookups month by month, the first month once more, and count each field's values.

    With the ``state_dir`` of an earlier run, only unfinished months are loaded.
    """
    root = state_dir or new_run_dir(spark, "profile_monthly_loads")
    batches = monthly_batches(ok_lookups(spark, base_dir), root)
    months = sorted(r.month for r in batches.select("month").distinct().collect())
    for month in [*months, *months[:1]]:
        load_month(batches.filter(F.col("month") == F.lit(month)), month, root)
    if not path_exists(spark, f"{root}/fields"):
        return spark.createDataFrame([], "month date, field string, records bigint, filled bigint")
    return filled_fields(read_profiles(spark, root), field_catalogue(spark, root))
