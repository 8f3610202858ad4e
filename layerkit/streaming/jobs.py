"""Continuous versions of the ingestion and monitoring jobs.

Each job takes a source (a landing folder, or one stored table file) and a
state folder holding the checkpoint and the outputs; calling it again with
the same state folder resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerkit.functions.text import strip_ws
from layerkit.functions.times import MICROS_PER_DAY
from layerkit.operators.sinks import rebalanced
from layerkit.plans.country import BRONZE_COLUMNS, BRONZE_DDL, parse_country_files
from layerkit.plans.profiles import latest_ok_per_symbol
from layerkit.sources import records
from layerkit.sources.tables import path_exists
from layerkit.streaming.common import batch_writer, file_stream, read_batches, run_available
from layerkit.workspace import new_run_dir

MICROS_PER_HOUR = 3_600_000_000


def _schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


# ---- country files -> bronze ------------------------------------------------------

def stream_country_files(spark: SparkSession, source: str, state_dir: str, max_files: int = 1) -> str:
    """Append each landed country file's rows to bronze exactly once.

    Uses the Parquet file sink, whose commit log makes appends exactly-once
    across restarts; bronze is partitioned by batch time. There is no
    watermark: a file landing late is still loaded.
    """
    bronze = f"{state_dir}/bronze/country_iso_profiles"
    files = file_stream(spark, source, _schema(spark, source), max_files)
    rows = parse_country_files(files)
    q = (rows.writeStream.format("parquet").option("path", bronze)
             .option("checkpointLocation", f"{state_dir}/checkpoints/country_files")
             .partitionBy("ingested_time").trigger(availableNow=True).start())
    q.awaitTermination()
    return bronze


def read_country_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the streamed bronze folder; the schema types the batch-time partition."""
    return spark.read.schema(StructType.fromDDL(BRONZE_DDL)).parquet(bronze).select(*BRONZE_COLUMNS)


def country_files_stream_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed country files into bronze, then restart and read it back."""
    state = new_run_dir(spark, "country_files_stream_bronze")
    source = f"{base_dir.rstrip('/')}/country_files.parquet"
    bronze = stream_country_files(spark, source, state)
    stream_country_files(spark, source, state)
    return read_country_bronze(spark, bronze)


# ---- lookup attempts -> current profile per symbol -------------------------------------

PROFILE_BUCKETS = 64


def stream_profile_upserts(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> str:
    """Keep the latest OK profile per symbol from the stream of lookup attempts.

    Each micro-batch appends its attempts to an attempt log (idempotent per
    batch id), recomputes the outcome of the lookups it touched, and
    rewrites only the profile-table buckets of the symbols it touched.
    Winners are decided by request time, never arrival order, so late
    attempts and repeated rows cannot make the table regress.
    """
    log_root = f"{state_dir}/attempt_log"
    table = f"{state_dir}/profiles"
    staging = f"{state_dir}/staging"
    schema = _schema(spark, source)
    log_writer = batch_writer(log_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log_writer(batch, batch_id)
        attempts = read_batches(spark, log_root, schema)
        touched = batch.select(strip_ws("symbol").alias("symbol")).distinct()
        lookups = attempts.join(touched, strip_ws(attempts["symbol"]) == touched["symbol"], "left_semi")
        out = records.lookup_outcomes(lookups, keep=["payload"]).filter(F.col("status") == "OK").select(
            "lookup_id", "symbol", "first_requested_at", records.payload_record("payload").alias("record"))
        fresh = latest_ok_per_symbol(out).withColumn("bucket", F.pmod(F.hash("symbol"), F.lit(PROFILE_BUCKETS)))
        buckets = touched.select(F.pmod(F.hash("symbol"), F.lit(PROFILE_BUCKETS)).alias("bucket")).distinct()
        merged = fresh
        if path_exists(spark, table):
            old = spark.read.parquet(table).join(buckets, "bucket", "left_semi") \
                .join(touched, "symbol", "left_anti")
            merged = old.select(*fresh.columns).unionByName(fresh)
        stage = f"{staging}/batch={batch_id}"
        merged.write.mode("overwrite").partitionBy("bucket").parquet(stage)
        (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("bucket").parquet(table))

    stream = file_stream(spark, source, schema, max_files)
    run_available(stream, f"{state_dir}/checkpoints/profiles", upsert)
    return table


def profile_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream lookup attempts into the current profile table; read it back."""
    state = new_run_dir(spark, "profile_stream_upsert")
    table = stream_profile_upserts(spark, f"{base_dir.rstrip('/')}/profile_fetches.parquet", state)
    return spark.read.parquet(table).select("symbol", "lookup_id", "first_requested_at", "record")


# ---- hourly attempt counts with a lateness allowance ------------------------------------

HOURLY_DDL = "fetch_id bigint, window_start timestamp, late boolean, failed boolean"
COUNTS_DDL = "window_start timestamp, attempts bigint, errors bigint, late_rows bigint"


def stream_hourly_counts(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> str:
    """Count attempts per UTC hour of request time from the attempt stream.

    A row is on time when it arrives at most 24 hours after its hour closes,
    by its own two times; late rows are counted apart. The state holds each
    attempt in four narrow columns, by week of request. A micro-batch reads only
    the weeks that it has rows for and writes these weeks' counts anew, so closed
    weeks are left alone, while a file that lands out of order still counts and
    copies that land apart count once. Both writes replace those of an earlier
    try of the same batch.
    """
    seen, counts = f"{state_dir}/seen_attempts", f"{state_dir}/hourly_counts"
    schema = _schema(spark, source)
    write_counts = batch_writer(counts)

    def count(batch: DataFrame, batch_id: int) -> None:
        start = F.timestamp_micros(F.floor(F.unix_micros("requested_at") / MICROS_PER_HOUR) * MICROS_PER_HOUR)
        week = F.floor(F.unix_micros("requested_at") / (7 * MICROS_PER_DAY))
        end_plus = F.unix_micros(start) + MICROS_PER_HOUR + 24 * MICROS_PER_HOUR
        late = F.unix_micros("received_at") > end_plus
        rows = batch.select("fetch_id", start.alias("window_start"), late.alias("late"), F.col("error").isNotNull().alias("failed"),
                            week.alias("week"), F.lit(batch_id).alias("batch")).distinct()
        rebalanced(rows, "week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("week", "batch").parquet(seen)
        weeks = [f"{seen}/week={r.week}" for r in batch.select(week.alias("week")).distinct().collect()]
        touched = spark.read.schema(HOURLY_DDL).option("basePath", seen).parquet(*weeks) if weeks else spark.createDataFrame([], HOURLY_DDL)
        write_counts(hourly_counts(touched), batch_id)

    run_available(file_stream(spark, source, schema, max_files), f"{state_dir}/checkpoints/hourly", count)
    return counts


def hourly_counts(attempts: DataFrame) -> DataFrame:
    """Count distinct attempts per hour: on time, failed among these, and late."""
    return attempts.dropDuplicates(["fetch_id", "window_start"]).groupBy("window_start").agg(
        F.count(F.when(~F.col("late"), 1)).alias("attempts"),
        F.count(F.when(~F.col("late") & F.col("failed"), 1)).alias("errors"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"))


def latest_hourly_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Each hour's counts as the last micro-batch that had rows for it left them."""
    written = read_batches(spark, counts, StructType.fromDDL(f"{COUNTS_DDL}, batch bigint"))
    newest = F.max_by(F.struct("attempts", "errors", "late_rows"), "batch").alias("newest")
    return written.groupBy("window_start").agg(newest).select("window_start", "newest.*")


def fetch_hourly_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly on-time attempts, errors and late rows from the attempt stream."""
    state = new_run_dir(spark, "fetch_hourly_stream_counts")
    return latest_hourly_counts(spark, stream_hourly_counts(spark, f"{base_dir.rstrip('/')}/profile_fetches.parquet", state))


# ---- listing rows -> distinct symbols per exchange and date ------------------------------

def stream_listing_counts(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> tuple[str, str]:
    """Row counts and distinct symbols per (file_date, exchange) from a listing stream.

    Streaming aggregations cannot count distinct values exactly, so each
    micro-batch writes its row counts and its distinct (date, exchange,
    symbol) triples under its batch id; the final counts are exact whatever
    the batching, order or restarts.
    """
    counts, symbols = f"{state_dir}/row_counts", f"{state_dir}/symbols"
    schema = _schema(spark, source)
    w_counts, w_symbols = batch_writer(counts), batch_writer(symbols)

    def process(batch: DataFrame, batch_id: int) -> None:
        w_counts(batch.groupBy("file_date", "exchange").agg(F.count("*").alias("rows")), batch_id)
        s = strip_ws("symbol")
        w_symbols(batch.filter(F.col("symbol").isNotNull()).select("file_date", "exchange", s.alias("symbol"))
                  .filter(F.col("symbol") != "").distinct(), batch_id)

    run_available(file_stream(spark, source, schema, max_files), f"{state_dir}/checkpoints/listings", process)
    return counts, symbols


def screener_stream_listing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct listed symbols per file date and exchange, from a stream."""
    state = new_run_dir(spark, "screener_stream_listing_counts")
    counts, symbols = stream_listing_counts(spark, f"{base_dir.rstrip('/')}/screener_rows.parquet", state)
    c = read_batches(spark, counts, StructType.fromDDL("file_date date, exchange string, rows bigint")) \
        .groupBy("file_date", "exchange").agg(F.sum("rows").alias("rows"))
    s = read_batches(spark, symbols, StructType.fromDDL("file_date date, exchange string, symbol string")) \
        .groupBy("file_date", "exchange").agg(F.count_distinct("symbol").alias("symbols"))
    return c.join(s, ["file_date", "exchange"], "left").select(
        "file_date", "exchange", "rows", F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"))
