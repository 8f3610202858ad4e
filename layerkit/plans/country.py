"""Country reference data: landed CSV files -> bronze -> silver -> gold.

Each job reads the stored tables of ``base_dir`` and writes its own tables
in a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.keys import padded_code, record_hash
from layerkit.functions.text import strip_ws
from layerkit.functions.times import batch_date, utc
from layerkit.operators import cleaning, history, numbering, sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.plans import defaults
from layerkit.sources import csv_text
from layerkit.sources.tables import read_table, require_stored_columns, require_table
from layerkit.workspace import new_namespace, new_run_dir

log = logging.getLogger(__name__)

COUNTRY_DATASET = "iso_country_profiles"
COUNTRY_FILE_PREFIX = "country_iso_profiles_"
BRONZE_COLUMNS = ["country", "country_common", "iso2", "iso3", "iso_num", "ingested_time"]
SILVER_COLUMNS = ["COUNTRY_KEY", "COUNTRY_NAME", "COUNTRY_FULL_NAME", "COUNTRY_ISO_CODE_2",
                  "COUNTRY_ISO_CODE_3", "COUNTRY_NUM_CODE", "INGESTED_TIME"]
COUNTRY_DIMENSION_COLUMNS = [*SILVER_COLUMNS[:-1], "EFFECTIVE_DATE", "EXPIRY_DATE", "IS_CURRENT"]
BRONZE_DDL = ("country string, country_common string, iso2 string, iso3 string, iso_num bigint, "
              "ingested_time timestamp")


def _lake(spark: SparkSession, label: str) -> Lakehouse:
    return Lakehouse(spark, new_run_dir(spark, label), new_namespace("lk"))


def _bronze_view(spark: SparkSession, base_dir: str) -> str:
    """Expose the stored bronze rows under a catalog name, without copying."""
    name = new_namespace("country_bronze")
    read_table(spark, base_dir, "country_bronze").createOrReplaceTempView(name)
    return name


# ---- parsing and loading landed files ----------------------------------------

def parse_country_files(files: DataFrame) -> DataFrame:
    """Bronze rows of landed country CSV files, stamped with each file's landing time."""
    rows = csv_text.csv_rows(files, csv_text.COUNTRY_COLUMNS, keep=["landed_at"])
    return rows.select(
        "country", "country_common", "iso2", "iso3",
        csv_text.integer_or_null("iso_num").alias("iso_num"),
        F.col("landed_at").alias("ingested_time"),
    )


def check_country_headers(files: DataFrame, reject_path: str) -> None:
    """Fail before loading when landed files lack a required column.

    All such files are listed, with what they lack, in a table at ``reject_path``.
    """
    bad = sinks.staged(csv_text.missing_header_columns(files, csv_text.COUNTRY_COLUMNS)
                       .select("file_name", "missing_columns"), reject_path)
    count, example = bad.agg(F.count("*"), F.min(F.struct("file_name", "missing_columns"))).first()
    if count:
        raise ValueError(f"{count} landed country files lack required columns, such as {example.file_name} "
                         f"({', '.join(example.missing_columns)}); all are listed in {reject_path}")


def load_country_files(spark: SparkSession, files: DataFrame, lake: Lakehouse) -> str:
    """Parse landed files, land each batch, load bronze replacing only loaded batches."""
    check_country_headers(files, f"{lake.root}/rejects/{COUNTRY_DATASET}-{uuid.uuid4().hex[:12]}")
    rows = parse_country_files(files)
    landed = sinks.land_by_date(rows, f"{lake.root}/landing/{COUNTRY_DATASET}").select(*BRONZE_COLUMNS)
    table = lake.table("bronze", "country_iso_profiles")
    sinks.overwrite_partitions(landed, table, lake.path("bronze", "country_iso_profiles"),
                               "ingested_time", required=BRONZE_COLUMNS)
    return table


def country_csv_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed country CSV file into bronze, one batch per file."""
    lake = _lake(spark, "country_csv_to_bronze")
    table = load_country_files(spark, read_table(spark, base_dir, "country_files"), lake)
    return spark.table(table).select(*BRONZE_COLUMNS)


# ---- bronze -> silver -> gold --------------------------------------------------

def silver_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze rows, derive the padded key and rename to silver."""
    deduped = cleaning.dedup_rows(bronze.select(*BRONZE_COLUMNS))
    keyed = deduped.withColumn("COUNTRY_KEY", padded_code("iso_num"))
    return keyed.select("COUNTRY_KEY", *[F.col(a).alias(b) for a, b in cleaning.SILVER_COUNTRY_NAMES.items()])


def promote_country_silver(spark: SparkSession, bronze_table: str, lake: Lakehouse) -> str:
    """Write the silver country table from bronze, replacing only present partitions.

    Row counts before and after de-duplication are gathered with
    observations during the write itself, so logging costs no extra job.
    """
    bronze = require_table(spark, bronze_table)
    before, after = Observation("bronze_rows"), Observation("silver_rows")
    counted = bronze.observe(before, F.count(F.lit(1)).alias("rows"))
    silver = silver_rows(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    table = lake.table("silver", "country_iso_profiles")
    sinks.overwrite_partitions(silver, table, lake.path("silver", "country_iso_profiles"), "INGESTED_TIME")
    log.info("country silver: %s bronze rows, %s after deduplication",
             before.get.get("rows"), after.get.get("rows"))
    return table


def promote_country_gold(spark: SparkSession, silver_table: str, lake: Lakehouse) -> str:
    """Copy silver to gold unchanged, replacing the gold partitions present in silver."""
    silver = require_table(spark, silver_table)
    seen = Observation("silver_rows")
    counted = silver.observe(seen, F.count(F.lit(1)).alias("rows"))
    table = lake.table("gold", "country_iso_profiles")
    sinks.overwrite_partitions(counted, table, lake.path("gold", "country_iso_profiles"), "INGESTED_TIME")
    log.info("country gold: %s silver rows promoted", seen.get.get("rows"))
    return table


def country_bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate, rename and key bronze countries into the silver table."""
    lake = _lake(spark, "country_bronze_to_silver")
    table = promote_country_silver(spark, _bronze_view(spark, base_dir), lake)
    return spark.table(table).select(*SILVER_COLUMNS)


def country_silver_to_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promote silver countries to gold, replacing the partitions present."""
    lake = _lake(spark, "country_silver_to_gold")
    silver = promote_country_silver(spark, _bronze_view(spark, base_dir), lake)
    gold = promote_country_gold(spark, silver, lake)
    return spark.table(gold).select(*SILVER_COLUMNS)


def country_versions(bronze: DataFrame) -> DataFrame:
    """One version per country and period of unchanged attributes.

    A country is its exact two-letter code. Of several rows in a batch the
    smallest counts (NULLs last). A NULL attribute keeps its last known value.
    Letter case and surrounding white space make no new version, and neither
    does a batch that lacks the country.
    """
    attributes = ["country", "country_common", "iso3", "iso_num"]
    nulls_last = [part for a in attributes for part in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))]
    states = bronze.filter(F.col("iso2").isNotNull()).groupBy("iso2", "ingested_time") \
        .agg(F.min(F.struct(*nulls_last)).alias("row")).select("iso2", "ingested_time", "row.*")
    filled = states.select("iso2", "ingested_time",
                           *[history.last_known(["iso2"], "ingested_time", a).alias(a) for a in attributes])
    compare = [F.lower(strip_ws(a)) for a in attributes[:3]] + [F.col("iso_num")]
    return history.versions(filled, ["iso2"], "ingested_time", compare, "EXPIRY_DATE", "IS_CURRENT")


def country_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the type-2 country dimension from all bronze batches and write its table.

    Rows without a two-letter code are set aside in a rejects folder.
    """
    lake = _lake(spark, "country_dimension_history")
    bronze = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    bronze.filter(F.col("iso2").isNull()).write.parquet(f"{lake.root}/rejects/country_dimension")
    named = country_versions(bronze).withColumn("COUNTRY_KEY", padded_code("iso_num")) \
        .withColumnsRenamed(cleaning.SILVER_COUNTRY_NAMES | {"ingested_time": "EFFECTIVE_DATE"})
    table = lake.table("gold", "dim_country")
    sinks.replace_table(named.select(*COUNTRY_DIMENSION_COLUMNS), table, lake.path("gold", "dim_country"))
    return spark.table(table)


# ---- column-level steps ----------------------------------------------------------

def dedup_country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bronze rows; the batch time takes part."""
    return cleaning.dedup_rows(read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS))


def rename_country_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze columns renamed to the silver names, in silver order."""
    return cleaning.rename_to_silver(read_table(spark, base_dir, "country_bronze"))


def country_key_pad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-padded country key of every distinct numeric code."""
    codes = read_table(spark, base_dir, "country_bronze").select("iso_num").distinct()
    return codes.select("iso_num", padded_code("iso_num").alias("COUNTRY_KEY"))


def batch_date_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing date label and landing path of every bronze batch."""
    times = read_table(spark, base_dir, "country_bronze").select("ingested_time").distinct()
    label = batch_date("ingested_time")
    return times.select(
        "ingested_time", label.alias("batch_date"),
        F.concat(F.lit(f"{COUNTRY_DATASET}/{COUNTRY_FILE_PREFIX}"), label, F.lit(".parquet")).alias("path"),
    )


def filter_upper_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with an ISO-3 code whose upper-cased name contains A."""
    return cleaning.filter_upper_contains(read_table(spark, base_dir, "country_bronze"))


def row_counts_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and duplicates of every bronze batch."""
    return cleaning.row_counts_per_batch(read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS))


def preview_order() -> list[Column]:
    return [F.col("ingested_time").desc_nulls_last(), F.col("iso2").asc_nulls_last(),
            F.col("country").asc_nulls_last(), F.col("country_common").asc_nulls_last(),
            F.col("iso3").asc_nulls_last(), F.col("iso_num").asc_nulls_last()]


def preview_rows(spark: SparkSession, base_dir: str, n: int = defaults.PREVIEW_ROWS) -> DataFrame:
    """The first n bronze rows, newest batch first, ranked."""
    bronze = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    return cleaning.preview_rows(bronze, preview_order(), n)


def sequence_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in
            ("iso2", "country", "country_common", "iso3", "iso_num", "ingested_time")]


def sequence_key_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bronze rows numbered densely in code order, as 4-digit keys."""
    distinct = cleaning.dedup_rows(read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS))
    return numbering.sequence_key(distinct, sequence_order(), "seq_id", 4)


def unique_id_assign(spark: SparkSession, base_dir: str, start: int = defaults.ID_START) -> DataFrame:
    """Every bronze row with a unique 64-bit ID at or above ``start``."""
    bronze = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    return numbering.unique_ids(bronze, "ID", start)


def record_hash_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each row's codes and name."""
    bronze = read_table(spark, base_dir, "country_bronze")
    return bronze.select("iso2", "iso3", "iso_num", "country",
                         record_hash("iso2", "iso3", "iso_num", "country").alias("record_hash"))


def require_columns(spark: SparkSession, base_dir: str,
                    required: str | list[str] = ("country", "iso2", "iso3", "ingested_time")) -> DataFrame:
    """Bronze rows unchanged when every required column exists; else ``ValueError``."""
    req = [required] if isinstance(required, str) else list(required)
    return cleaning.require_columns(read_table(spark, base_dir, "country_bronze"), req)


def country_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """ISO-2 codes mapping to several ISO-3 codes or numbers across bronze history.

    Distinct (iso2, value) pairs are formed first, so each collected array
    holds distinct codes only, however many rows repeat them.
    """
    bronze = read_table(spark, base_dir, "country_bronze").filter(F.col("iso2").isNotNull())
    iso3 = bronze.filter(F.col("iso3").isNotNull()).select("iso2", "iso3").distinct() \
        .groupBy("iso2").agg(F.array_sort(F.collect_list("iso3")).alias("iso3_values"))
    nums = bronze.filter(F.col("iso_num").isNotNull()).select("iso2", "iso_num").distinct() \
        .groupBy("iso2").agg(F.array_sort(F.collect_list("iso_num")).alias("iso_num_values"))
    j = iso3.join(nums, "iso2", "full_outer").select(
        "iso2",
        F.coalesce("iso3_values", F.array().cast("array<string>")).alias("iso3_values"),
        F.coalesce("iso_num_values", F.array().cast("array<bigint>")).alias("iso_num_values"))
    return j.filter((F.size("iso3_values") > 1) | (F.size("iso_num_values") > 1))


def country_batch_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries whose attribute set changed between consecutive bronze batches.

    A country's state in a batch is its set of distinct attribute tuples,
    each encoded as JSON text so that NULLs compare as equal values. Two
    anti-joins on (iso2, batch pair, tuple) find states that differ; no set
    is ever collected.
    """
    rows = read_table(spark, base_dir, "country_bronze")
    bronze = rows.filter(F.col("iso2").isNotNull())
    batches = rows.select("ingested_time").distinct()
    # One row per batch: bounded by the number of loads, not by the data.
    order = Window.orderBy("ingested_time")
    pairs = batches.select("ingested_time", F.lag("ingested_time").over(order).alias("previous_ingested_time")) \
        .filter(F.col("previous_ingested_time").isNotNull())
    state = bronze.select("iso2", "ingested_time",
                          F.to_json(F.struct("country", "country_common", "iso3", "iso_num")).alias("t")).distinct()
    cur = state.join(pairs, "ingested_time")
    prev = state.select("iso2", F.col("ingested_time").alias("previous_ingested_time"), "t")
    present = cur.select("iso2", "ingested_time", "previous_ingested_time").distinct() \
        .join(prev.select("iso2", "previous_ingested_time").distinct(), ["iso2", "previous_ingested_time"], "left_semi")
    gained = cur.join(prev, ["iso2", "previous_ingested_time", "t"], "left_anti") \
        .select("iso2", "ingested_time", "previous_ingested_time")
    prev_next = prev.join(pairs, "previous_ingested_time")
    lost = prev_next.join(state.select("iso2", "ingested_time", "t"), ["iso2", "ingested_time", "t"], "left_anti") \
        .select("iso2", "ingested_time", "previous_ingested_time")
    changed = gained.unionByName(lost).distinct()
    return changed.join(present, ["iso2", "ingested_time", "previous_ingested_time"], "left_semi") \
        .select("iso2", "ingested_time", "previous_ingested_time")


# ---- write modes ------------------------------------------------------------------

def append_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every bronze batch to a new partitioned table, then append again."""
    lake = _lake(spark, "append_batch")
    table, path = lake.table("bronze", "country_append"), lake.path("bronze", "country_append")
    sinks.declare_table(spark, table, BRONZE_DDL, path, ["ingested_time"])
    bronze = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    sinks.append_table(bronze, table, path, "ingested_time")
    sinks.append_table(bronze, table, path, "ingested_time")
    return spark.table(table).select(*BRONZE_COLUMNS)


def replace_table_batch(spark: SparkSession, base_dir: str,
                        split: dt.datetime = defaults.SPLIT_TIME) -> DataFrame:
    """Create a table from earlier batches, then replace it with later ones minus a column."""
    lake = _lake(spark, "replace_table_batch")
    t = utc(split)
    table, path = lake.table("bronze", "country_replace"), lake.path("bronze", "country_replace")
    bronze = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    sinks.create_table_as(bronze.filter(F.col("ingested_time") < F.lit(t)), table, path, "ingested_time")
    later = bronze.filter(F.col("ingested_time") >= F.lit(t)).drop("country_common")
    sinks.replace_table(later, table, path, "ingested_time")
    return spark.table(table).select("country", "iso2", "iso3", "iso_num", "ingested_time")


def land_csv_export(spark: SparkSession, base_dir: str, batch_time: dt.datetime | None = None) -> DataFrame:
    """Land one bronze batch as header CSV in its dated folder, twice; read it back."""
    bronze = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    t = utc(batch_time) if batch_time else defaults.latest_value(bronze, "ingested_time")
    from layerkit.functions.times import batch_label

    root = new_run_dir(spark, "land_csv_export")
    folder = f"{root}/landing/{COUNTRY_DATASET}/{batch_label(t)}"
    batch = bronze.filter(F.col("ingested_time") == F.lit(t))
    sinks.land_csv(batch, folder)
    sinks.land_csv(batch, folder)
    return sinks.read_landed_csv(spark, folder, bronze.schema)


def landing_to_bronze(spark: SparkSession, base_dir: str,
                      split: dt.datetime = defaults.SPLIT_TIME) -> DataFrame:
    """Land later batches as landing objects and load them into bronze twice.

    The bronze table starts with the earlier batches; each load replaces
    the partitions its rows carry, so the rerun adds nothing.
    """
    lake = _lake(spark, "landing_to_bronze")
    t = utc(split)
    bronze_rows = read_table(spark, base_dir, "country_bronze").select(*BRONZE_COLUMNS)
    table, path = lake.table("bronze", "country_iso_profiles"), lake.path("bronze", "country_iso_profiles")
    sinks.create_table_as(bronze_rows.filter(F.col("ingested_time") < F.lit(t)), table, path, "ingested_time")
    landing_root = f"{lake.root}/landing/{COUNTRY_DATASET}"
    later = bronze_rows.filter(F.col("ingested_time") >= F.lit(t))
    land_objects(later, landing_root)
    objects = landing_objects(spark, landing_root)
    for _ in range(2):
        load_landing(spark, objects, landing_root, table, path)
    return spark.table(table).select(*BRONZE_COLUMNS)


def land_objects(rows: DataFrame, landing_root: str, ts: str = "ingested_time") -> None:
    """One landing object (folder) per batch time, named by date and time in UTC."""
    label = F.concat(batch_date(ts, "UTC"), F.lit("_"), F.unix_micros(F.col(ts)).cast("string"))
    (sinks.rebalanced(rows.withColumn("batch", F.concat(F.lit(COUNTRY_FILE_PREFIX), label)), "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(landing_root))


def landing_objects(spark: SparkSession, landing_root: str) -> list[str]:
    """Paths of the landing objects under a landing folder (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith("batch="))


def load_landing(spark: SparkSession, objects: list[str], landing_root: str, table: str, path: str) -> None:
    """Load landing objects into a bronze table, replacing only their partitions.

    The required columns are checked in every object before anything is written.
    """
    if not objects:
        return
    required = spark.table(table).columns
    require_stored_columns(spark, objects, required)
    landed = spark.read.option("basePath", landing_root).parquet(*objects).drop("batch")
    sinks.overwrite_partitions(landed, table, path, "ingested_time", required=required)


# ---- reference SQL (DuckDB) for the jobs above; tables are views by name -------------

_PADDED_ISO_NUM = ("CASE WHEN iso_num IS NULL THEN NULL "
                   "WHEN length(CAST(abs(iso_num) AS VARCHAR)) < 4 THEN lpad(CAST(abs(iso_num) AS VARCHAR), 4, '0') "
                   "ELSE CAST(abs(iso_num) AS VARCHAR) END")

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

DISTINCT_COUNTRY_ROWS_SQL = """
SELECT DISTINCT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze
"""

SILVER_COUNTRY_NAMES_SQL = """
SELECT country AS COUNTRY_NAME, country_common AS COUNTRY_FULL_NAME, iso2 AS COUNTRY_ISO_CODE_2,
       iso3 AS COUNTRY_ISO_CODE_3, iso_num AS COUNTRY_NUM_CODE, ingested_time AS INGESTED_TIME
FROM country_bronze
"""

PADDED_COUNTRY_KEY_SQL = f"""
SELECT iso_num, {_PADDED_ISO_NUM} AS COUNTRY_KEY FROM (SELECT DISTINCT iso_num FROM country_bronze)
"""

BATCH_DATE_LABEL_SQL = """
SELECT ingested_time, strftime(make_timestamp(epoch_us(ingested_time) + 25200000000), '%Y%m%d') AS batch_date,
       'iso_country_profiles/country_iso_profiles_'
         || strftime(make_timestamp(epoch_us(ingested_time) + 25200000000), '%Y%m%d') || '.parquet' AS path
FROM (SELECT DISTINCT ingested_time FROM country_bronze)
"""

BATCH_ROW_COUNTS_SQL = """
SELECT ingested_time, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS duplicates
FROM (SELECT country, country_common, iso2, iso3, iso_num, ingested_time, count(*) AS n
      FROM country_bronze GROUP BY ALL)
GROUP BY ingested_time
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_time DESC NULLS LAST, iso2 NULLS LAST, country NULLS LAST,
            country_common NULLS LAST, iso3 NULLS LAST, iso_num NULLS LAST) AS INTEGER) AS rank,
       country, country_common, iso2, iso3, iso_num, ingested_time
FROM country_bronze
ORDER BY rank LIMIT 20
"""

DENSE_SEQUENCE_KEY_SQL = """
SELECT CASE WHEN length(CAST(n AS VARCHAR)) < 4 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END
         AS seq_id, country, country_common, iso2, iso3, iso_num, ingested_time
FROM (SELECT *, row_number() OVER (ORDER BY iso2 NULLS LAST, country NULLS LAST, country_common NULLS LAST,
             iso3 NULLS LAST, iso_num NULLS LAST, ingested_time NULLS LAST) AS n
      FROM (SELECT DISTINCT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze))
"""

COUNTRY_RECORD_HASH_SQL = """
SELECT iso2, iso3, iso_num, country,
       sha256(concat_ws('||', iso2, iso3, CAST(iso_num AS VARCHAR), country)) AS record_hash
FROM country_bronze
"""

ALL_BRONZE_ROWS_SQL = """
SELECT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze
"""

COUNTRY_CODE_CONFLICTS_SQL = """
WITH a AS (
  SELECT iso2,
         list_sort(list(DISTINCT iso3) FILTER (WHERE iso3 IS NOT NULL)) AS iso3_values,
         list_sort(list(DISTINCT iso_num) FILTER (WHERE iso_num IS NOT NULL)) AS iso_num_values
  FROM country_bronze WHERE iso2 IS NOT NULL GROUP BY iso2)
SELECT iso2, coalesce(iso3_values, []::VARCHAR[]) AS iso3_values,
       coalesce(iso_num_values, []::BIGINT[]) AS iso_num_values
FROM a WHERE len(coalesce(iso3_values, [])) > 1 OR len(coalesce(iso_num_values, [])) > 1
"""

COUNTRY_DIMENSION_SQL = f"""
WITH one AS (SELECT iso2, ingested_time, country, country_common, iso3, iso_num FROM country_bronze WHERE iso2 IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY iso2, ingested_time ORDER BY country NULLS LAST,
                                        country_common NULLS LAST, iso3 NULLS LAST, iso_num NULLS LAST) = 1),
filled AS (SELECT iso2, ingested_time, last_value(country IGNORE NULLS) OVER w AS country,
                  last_value(country_common IGNORE NULLS) OVER w AS country_common,
                  last_value(iso3 IGNORE NULLS) OVER w AS iso3, last_value(iso_num IGNORE NULLS) OVER w AS iso_num
           FROM one WINDOW w AS (PARTITION BY iso2 ORDER BY ingested_time)),
plain AS (SELECT *, row_number() OVER (PARTITION BY iso2 ORDER BY ingested_time) AS n, lower(trim(country, {_WS})) AS a,
                 lower(trim(country_common, {_WS})) AS b, lower(trim(iso3, {_WS})) AS c FROM filled),
kept AS (SELECT p.* FROM plain p LEFT JOIN plain q ON q.iso2 = p.iso2 AND q.n = p.n - 1
         WHERE p.n = 1 OR p.a IS DISTINCT FROM q.a OR p.b IS DISTINCT FROM q.b OR p.c IS DISTINCT FROM q.c
            OR p.iso_num IS DISTINCT FROM q.iso_num)
SELECT {_PADDED_ISO_NUM} AS COUNTRY_KEY, country, country_common, iso2, iso3, iso_num, ingested_time,
       lead(ingested_time) OVER w, lead(ingested_time) OVER w IS NULL
FROM kept WINDOW w AS (PARTITION BY iso2 ORDER BY ingested_time)
"""

COUNTRY_BATCH_DRIFT_SQL = """
WITH b AS (SELECT ingested_time, lag(ingested_time) OVER (ORDER BY ingested_time) AS previous_ingested_time
           FROM (SELECT DISTINCT ingested_time FROM country_bronze)),
s AS (SELECT iso2, ingested_time,
             list_sort(list(DISTINCT to_json(struct_pack(country := country, country_common := country_common,
                                                         iso3 := iso3, iso_num := iso_num)))) AS st
      FROM country_bronze WHERE iso2 IS NOT NULL GROUP BY iso2, ingested_time)
SELECT c.iso2, c.ingested_time, b.previous_ingested_time
FROM s c JOIN b ON c.ingested_time = b.ingested_time
JOIN s p ON p.iso2 = c.iso2 AND p.ingested_time = b.previous_ingested_time
WHERE c.st <> p.st
"""

APPENDED_TWICE_SQL = """
SELECT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze
UNION ALL
SELECT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze
"""

REPLACED_BATCH_SQL = """
SELECT country, iso2, iso3, iso_num, ingested_time FROM country_bronze
WHERE ingested_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

LATEST_BATCH_ROWS_SQL = """
SELECT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze
WHERE ingested_time = (SELECT max(ingested_time) FROM country_bronze)
"""

SILVER_COUNTRIES_SQL = f"""
SELECT {_PADDED_ISO_NUM} AS COUNTRY_KEY, country AS COUNTRY_NAME, country_common AS COUNTRY_FULL_NAME,
       iso2 AS COUNTRY_ISO_CODE_2, iso3 AS COUNTRY_ISO_CODE_3, iso_num AS COUNTRY_NUM_CODE,
       ingested_time AS INGESTED_TIME
FROM (SELECT DISTINCT country, country_common, iso2, iso3, iso_num, ingested_time FROM country_bronze)
"""
