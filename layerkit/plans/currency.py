"""Currency reference data: landed keyed-JSON files -> bronze -> type-2 dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.keys import padded_code, record_hash
from layerkit.functions.times import utc
from layerkit.operators import numbering, sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.plans import defaults
from layerkit.sources import keyed_json
from layerkit.sources.tables import read_table
from layerkit.workspace import new_namespace, new_run_dir

CURRENCY_DATASET = "currency_profiles"
CURRENCY_FIELDS = ["name", "name_plural", "symbol", "symbol_native", "decimal_digits", "rounding", "code"]
BRONZE_COLUMNS = ["currency_code", *CURRENCY_FIELDS, "ingested_time"]
DIM_COLUMNS = ["CURRENCY_KEY", "CURRENCY_NAME", "CURRENCY_ISO_CODE", "CREATED_AT", "UPDATED_AT",
               "IS_CURRENT", "EFFECTIVE_DATE", "EXPIRY_DATE"]
# Characters that the declared dimension table holds.
TEXT_LENGTHS = {"CURRENCY_KEY": 10, "CURRENCY_NAME": 30, "CURRENCY_ISO_CODE": 10}


def parse_currency_files(files: DataFrame) -> DataFrame:
    """One bronze row per currency code of every file that is a JSON object."""
    rows = keyed_json.keyed_rows(files, "body", "currency_code", keyed_json.CURRENCY_FIELDS, keep=["landed_at"])
    return rows.select("currency_code", *CURRENCY_FIELDS, F.col("landed_at").alias("ingested_time"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Landed files whose body is not one JSON object; they load no rows."""
    return files.filter(~keyed_json.is_json_object("body"))


def bronze_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_currency_files(read_table(spark, base_dir, "currency_files"))


def currency_json_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed currency file into bronze, one batch per file.

    Files that are not JSON objects are set aside in a rejected folder;
    each batch lands as Parquet in its date folder; bronze partitions by
    batch time and a reload replaces only the loaded batches.
    """
    lake = Lakehouse(spark, new_run_dir(spark, "currency_json_to_bronze"), new_namespace("lk"))
    files = read_table(spark, base_dir, "currency_files")
    rejected_files(files).write.mode("overwrite").parquet(f"{lake.root}/rejected/{CURRENCY_DATASET}")
    rows = parse_currency_files(files)
    landed = sinks.land_by_date(rows, f"{lake.root}/landing/{CURRENCY_DATASET}").select(*BRONZE_COLUMNS)
    table = lake.table("bronze", "currency_profiles")
    sinks.overwrite_partitions(landed, table, lake.path("bronze", "currency_profiles"), "ingested_time",
                               required=BRONZE_COLUMNS)
    return spark.table(table).select(*BRONZE_COLUMNS)


def stamp_batch_time(spark: SparkSession, base_dir: str, batch_time: dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Parsed currency rows, every one stamped with the same batch time.

    The stamp is a literal fixed on the driver, so it cannot differ between
    tasks, retries or partitions.
    """
    rows = bronze_currencies(spark, base_dir).drop("ingested_time")
    return rows.withColumn("Ingested_Time", F.lit(utc(batch_time)).cast("timestamp"))


def latest_names(bronze: DataFrame) -> DataFrame:
    """Per code, the name of its latest batch having a name (ties: greatest)."""
    named = bronze.filter(F.col("name").isNotNull())
    best = F.max(F.struct("ingested_time", "name"))
    return named.groupBy("currency_code").agg(best["name"].alias("source_name"))


def apply_currency_names(dim: DataFrame, names: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The next currency dimension after applying the latest names.

    Current rows whose name fingerprint differs from the source's are
    closed at ``run_time`` and get a new current version with the same key;
    codes with no current row get new keys, numbered on from the largest
    key in code order.
    """
    r = F.lit(utc(run_time)).cast("timestamp")
    cur = dim.filter(F.col("IS_CURRENT"))
    fp_dim = F.concat(F.col("CURRENCY_NAME").isNull().cast("string"), record_hash("CURRENCY_NAME"))
    fp_src = F.concat(F.col("source_name").isNull().cast("string"), record_hash("source_name"))
    j = dim.join(names, dim["CURRENCY_ISO_CODE"] == names["currency_code"], "left")
    renamed = F.col("IS_CURRENT") & F.col("currency_code").isNotNull() & (fp_dim != fp_src)
    kept = j.select(
        "CURRENCY_KEY", "CURRENCY_NAME", "CURRENCY_ISO_CODE", "CREATED_AT",
        F.when(renamed, r).otherwise(F.col("UPDATED_AT")).alias("UPDATED_AT"),
        F.when(renamed, F.lit(False)).otherwise(F.col("IS_CURRENT")).alias("IS_CURRENT"),
        "EFFECTIVE_DATE",
        F.when(renamed, r).otherwise(F.col("EXPIRY_DATE")).alias("EXPIRY_DATE"),
    )
    versions = j.filter(renamed).select("CURRENCY_KEY", F.col("source_name").alias("CURRENCY_NAME"),
                                        "CURRENCY_ISO_CODE")
    new_codes = names.join(cur, names["currency_code"] == cur["CURRENCY_ISO_CODE"], "left_anti")
    max_key = dim.agg(F.max(F.col("CURRENCY_KEY").try_cast("bigint"))).first()[0] or 0
    numbered = numbering.dense_sequence(new_codes, [F.col("currency_code").asc()], "_n")
    fresh = numbered.select(padded_code(F.col("_n") + F.lit(max_key), 4).alias("CURRENCY_KEY"),
                            F.col("source_name").alias("CURRENCY_NAME"),
                            F.col("currency_code").alias("CURRENCY_ISO_CODE"))
    inserted = versions.unionByName(fresh).select(
        "CURRENCY_KEY", "CURRENCY_NAME", "CURRENCY_ISO_CODE",
        r.alias("CREATED_AT"), r.alias("UPDATED_AT"), F.lit(True).alias("IS_CURRENT"),
        r.alias("EFFECTIVE_DATE"), F.lit(None).cast("timestamp").alias("EXPIRY_DATE"))
    return kept.unionByName(inserted)


def currency_dimension_load(spark: SparkSession, base_dir: str, run_time: dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Apply the latest bronze currency names to the type-2 currency dimension.

    The full next state is staged, then replaces the dimension table. A
    rerun with the same bronze changes nothing: names already current have
    equal fingerprints.
    """
    root = new_run_dir(spark, "currency_dimension_load")
    lake = Lakehouse(spark, root, new_namespace("lk"))
    table, path = lake.table("silver", "dim_currency"), lake.path("silver", "dim_currency")
    sinks.create_table_as(read_table(spark, base_dir, "dim_currency").select(*DIM_COLUMNS), table, path)
    names = latest_names(bronze_currencies(spark, base_dir))
    nxt = apply_currency_names(spark.table(table), names, run_time)
    sinks.replace_staged(nxt, table, path, f"{root}/staging/dim_currency")
    return spark.table(table).select(*DIM_COLUMNS)


def currency_dimension_declared_load(spark: SparkSession, base_dir: str,
                                     run_time: dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Store the loaded currency dimension in its declared table with limited text lengths.

    If one row of a currency does not fit, all its rows go to a reject table,
    so that no currency keeps half a history. Returns the rows of both tables;
    ``stored`` is true for those of the declared one.
    """
    loaded = currency_dimension_load(spark, base_dir, run_time)
    too_long = F.lit(False)
    for name, size in TEXT_LENGTHS.items():
        too_long = too_long | F.coalesce(F.char_length(name) > size, F.lit(False))
    misfits = loaded.filter(too_long).select(F.col("CURRENCY_ISO_CODE").alias("_code")).distinct()
    same_code = F.col("CURRENCY_ISO_CODE").eqNullSafe(F.col("_code"))

    lake = Lakehouse(spark, new_run_dir(spark, "currency_dimension_declared_load"), new_namespace("lk"))
    table, rejects = lake.table("gold", "dim_currency"), lake.table("gold", "dim_currency_rejects")
    types = {f.name: f.dataType.simpleString() for f in loaded.schema}
    types |= {name: f"varchar({size})" for name, size in TEXT_LENGTHS.items()}
    sinks.declare_table(spark, table, ", ".join(f"{c} {types[c]}" for c in DIM_COLUMNS), lake.path("gold", "dim_currency"))
    sinks.insert_by_position(loaded.join(misfits, same_code, "left_anti").select(*DIM_COLUMNS), table)
    sinks.create_table_as(loaded.join(misfits, same_code, "left_semi").select(*DIM_COLUMNS), rejects,
                          lake.path("gold", "dim_currency_rejects"))
    return spark.table(table).withColumn("stored", F.lit(True)).unionByName(
        spark.table(rejects).withColumn("stored", F.lit(False)))


def currency_dim_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes found only in bronze files, or only among current dimension rows."""
    bronze = bronze_currencies(spark, base_dir).select(F.col("currency_code").alias("code")).distinct()
    dim = read_table(spark, base_dir, "dim_currency").filter(F.col("IS_CURRENT")) \
        .select(F.col("CURRENCY_ISO_CODE").alias("code")).distinct()
    return (bronze.join(dim, "code", "left_anti").withColumn("side", F.lit("BRONZE_ONLY"))
            .unionByName(dim.join(bronze, "code", "left_anti").withColumn("side", F.lit("DIMENSION_ONLY"))))


def currency_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each currency's name changes between its successive bronze batches.

    The window runs over one row per (code, batch), so a code's partition
    holds at most one row per landed file.
    """
    per_batch = bronze_currencies(spark, base_dir).groupBy("currency_code", "ingested_time") \
        .agg(F.max("name").alias("name"))
    w = Window.partitionBy("currency_code").orderBy("ingested_time")
    with_prev = per_batch.select("*", F.lag("name").over(w).alias("old_name"),
                                 F.lag("ingested_time").over(w).alias("_prev_time"))
    return with_prev.filter(F.col("_prev_time").isNotNull() & ~F.col("old_name").eqNullSafe(F.col("name"))) \
        .select("currency_code", "ingested_time", "old_name", F.col("name").alias("new_name"))


# ---- reference SQL (DuckDB) for the jobs above; tables are views by name -------------

_CURRENCY_BRONZE_CTE = """
bronze AS (
  SELECT k AS currency_code,
         json_extract_string(inner_obj, '$.name') AS name,
         json_extract_string(inner_obj, '$.name_plural') AS name_plural,
         json_extract_string(inner_obj, '$.symbol') AS symbol,
         json_extract_string(inner_obj, '$.symbol_native') AS symbol_native,
         TRY_CAST(json_extract(inner_obj, '$.decimal_digits') AS BIGINT) AS decimal_digits,
         TRY_CAST(json_extract(inner_obj, '$.rounding') AS DOUBLE) AS rounding,
         json_extract_string(inner_obj, '$.code') AS code,
         landed_at AS ingested_time
  FROM (SELECT landed_at, k, json_extract(body, '$."' || k || '"') AS inner_obj
        FROM (SELECT landed_at, body, unnest(json_keys(body)) AS k FROM currency_files
              WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT')))
"""

BRONZE_CURRENCIES_SQL = f"WITH {_CURRENCY_BRONZE_CTE} SELECT * FROM bronze"

STAMPED_CURRENCIES_SQL = f"""
WITH {_CURRENCY_BRONZE_CTE}
SELECT currency_code, name, name_plural, symbol, symbol_native, decimal_digits, rounding, code,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS Ingested_Time
FROM bronze
"""

CURRENCY_ORPHANS_SQL = f"""
WITH {_CURRENCY_BRONZE_CTE},
b AS (SELECT DISTINCT currency_code AS code FROM bronze),
d AS (SELECT DISTINCT CURRENCY_ISO_CODE AS code FROM dim_currency WHERE IS_CURRENT)
SELECT code, 'BRONZE_ONLY' AS side FROM b WHERE code NOT IN (SELECT code FROM d WHERE code IS NOT NULL)
UNION ALL
SELECT code, 'DIMENSION_ONLY' AS side FROM d WHERE code NOT IN (SELECT code FROM b WHERE code IS NOT NULL)
"""

CURRENCY_CHANGE_LOG_SQL = f"""
WITH {_CURRENCY_BRONZE_CTE},
per AS (SELECT currency_code, ingested_time, max(name) AS name FROM bronze GROUP BY currency_code, ingested_time),
w AS (SELECT *, lag(name) OVER (PARTITION BY currency_code ORDER BY ingested_time) AS old_name,
             lag(ingested_time) OVER (PARTITION BY currency_code ORDER BY ingested_time) AS prev_time FROM per)
SELECT currency_code, ingested_time, old_name, name AS new_name FROM w
WHERE prev_time IS NOT NULL AND old_name IS DISTINCT FROM name
"""
