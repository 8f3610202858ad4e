"""Ticker profile lookups: attempts, outcomes, records and bronze loads.

``profile_fetches`` holds every lookup attempt. A lookup's outcome comes from
its highest attempt; its record is that attempt's JSON payload kept as a
string map. Hot tickers (one may hold a large share of all rows) are handled by
grouping on ``lookup_id`` or ``fetch_id`` (fine-grained keys) and by partial
aggregation wherever a per-symbol result is needed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws
from layerkit.functions.times import MICROS_PER_DAY, batch_date, day_start_utc, local_date, utc
from layerkit.functions.values import scrub_infinity_text
from layerkit.operators import cleaning, ordered, sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.sources import records
from layerkit.sources.tables import path_exists, read_table
from layerkit.workspace import new_namespace, new_run_dir

log = logging.getLogger(__name__)

PROFILE_COLUMNS = ["symbol", "lookup_id", "record", "ingested_time"]
# Payload fields that stay text even if all their values are digits.
TEXT_FIELDS = ("zip",)


def fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_fetches")


def scrub_infinities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct fetch's payload as a map with infinities set to NULL."""
    rows = records.unique_fetches(fetches(spark, base_dir).filter(F.col("payload").isNotNull())
                                  .select("fetch_id", "payload"))
    return rows.select("fetch_id", records.payload_record("payload", scrub=True).alias("record")) \
        .filter(F.col("record").isNotNull())


def lookup_with_retry_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome per lookup: OK, NO_DATA, FILTERED or ERROR after retries."""
    return records.lookup_outcomes(fetches(spark, base_dir)).select(
        "lookup_id", "symbol", "attempts", "first_requested_at", "status")


def profile_field_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of payload fields with presence, non-null and numeric counts."""
    return records.field_statistics(fetches(spark, base_dir)).select(
        "field", "present", "non_null", "numeric", "all_numeric")


def ok_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """OK lookups with their record (highest attempt's payload)."""
    out = records.lookup_outcomes(fetches(spark, base_dir), keep=["payload"]).filter(F.col("status") == "OK")
    return out.select("lookup_id", "symbol", "first_requested_at",
                      records.payload_record("payload").alias("record"))


def profile_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per OK lookup: a column per discovered field.

    The field list is discovered by one distributed aggregation and only
    the names (one per distinct key) reach the driver, sorted; a field is
    typed ``double`` when every non-null value parses as a number, unless it
    is one of ``TEXT_FIELDS``.
    """
    stats = records.field_statistics(fetches(spark, base_dir)).select("field", "all_numeric").collect()
    fields = sorted(((r.field, bool(r.all_numeric)) for r in stats), key=lambda t: t[0])
    if not any(f == "symbol" for f, _ in fields):
        fields = sorted([*fields, ("symbol", False)])
    ok = ok_lookups(spark, base_dir)
    with_symbol = ok.withColumn("record", records.with_symbol(F.col("record"), F.col("symbol")))
    return records.wide_table(with_symbol, "record", fields, ["lookup_id", "first_requested_at"], TEXT_FIELDS)


def top_looked_up_symbols(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most looked-up symbols with their attempts and failures.

    Copies of a fetch are dropped by a shuffle on ``fetch_id`` (uniform);
    per-symbol counts then aggregate partially before their shuffle, so a
    hot symbol costs one row per task. Ranking runs over one row per symbol.
    """
    rows = records.unique_fetches(fetches(spark, base_dir))
    per_pair = rows.groupBy(strip_ws("symbol").alias("symbol"), "lookup_id").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"))
    per_symbol = per_pair.groupBy("symbol").agg(
        F.count("*").alias("lookups"), F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed_attempts"))
    # The k-th largest lookup count (one scalar) bounds the ranked set; ties
    # at the cut are kept, so competition ranks are exact.
    cut = per_symbol.orderBy(F.col("lookups").desc()).limit(k).agg(F.min("lookups")).first()[0]
    ranked = per_symbol.filter(F.col("lookups") >= F.lit(cut if cut is not None else 0))
    w = Window.orderBy(F.col("lookups").desc())
    return ranked.select("symbol", F.rank().over(w).cast("int").alias("rank"), "lookups", "attempts",
                         "failed_attempts").filter(F.col("rank") <= k)


def lookup_backoff_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups breaking the retry rules: too many attempts, gaps, early retries,
    or attempts after a success.

    Each lookup's attempts (at most a handful) are ordered inside one
    ``lookup_id`` group; the key is fine-grained, so groups stay small.
    """
    rows = records.unique_fetches(fetches(spark, base_dir)).select(
        "lookup_id", "attempt", "requested_at", "error")
    per = rows.groupBy("lookup_id").agg(
        F.array_sort(F.collect_list(F.struct("attempt", "requested_at", F.col("error").isNull().alias("ok"))))
        .alias("a"))
    n = F.size("a")
    gap = ~F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(True),
                       lambda acc, i: acc & (F.col("a")[i]["attempt"] == i + 1))
    pairs = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))
    early = F.exists(F.filter(pairs, lambda i: i + 1 < n), lambda i: (
        F.col("a")[i + 1]["attempt"] == F.col("a")[i]["attempt"] + 1) & (
        F.unix_micros(F.col("a")[i + 1]["requested_at"]) - F.unix_micros(F.col("a")[i]["requested_at"])
        < F.pow(F.lit(2.0), F.col("a")[i]["attempt"] - 1) * 1_000_000))
    after_success = F.exists(F.filter(pairs, lambda i: i + 1 < n), lambda i: F.col("a")[i]["ok"])
    issues = F.array_compact(F.array(
        F.when(n > 3, F.lit("TOO_MANY")),
        F.when(gap, F.lit("GAP")),
        F.when(early, F.lit("EARLY")),
        F.when(after_success, F.lit("AFTER_SUCCESS")),
    ))
    return per.select("lookup_id", F.explode(issues).alias("issue"))


def latest_ok_per_symbol(ok: DataFrame) -> DataFrame:
    """Latest OK lookup per symbol (ties: larger lookup id), by partial aggregation."""
    order = F.struct("first_requested_at", "lookup_id")
    best = ok.groupBy("symbol").agg(F.max(order).alias("_b"), F.max_by("record", order).alias("_r"))
    return best.select(
        "symbol", F.col("_b.lookup_id").alias("lookup_id"),
        F.col("_b.first_requested_at").alias("first_requested_at"),
        records.with_symbol(F.col("_r"), F.col("symbol")).alias("record"))


def latest_profile_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent usable profile record of every symbol."""
    return latest_ok_per_symbol(ok_lookups(spark, base_dir))


def profile_change_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that changed since the same symbol's previous usable record.

    The previous lookup is found on narrow rows by a day-bucketed ordered
    operator, so a symbol with a large share of all lookups is spread over many
    tasks. Only then are the two records joined in, by lookup.
    """
    ok = sinks.staged(ok_lookups(spark, base_dir), new_run_dir(spark, "usable_records"))
    pairs = ordered.previous_in_order(ok.select("symbol", "first_requested_at", "lookup_id"), ["symbol"],
                                      ["first_requested_at", "lookup_id"], ["lookup_id"],
                                      ordered.day_bucket("first_requested_at")) \
        .filter(F.col("prev_lookup_id").isNotNull()).drop("first_requested_at")
    fields = ok.select("lookup_id", F.map_filter("record", lambda k, v: k != "symbol").alias("record"))
    both = pairs.join(fields, "lookup_id").join(
        fields.select(F.col("lookup_id").alias("prev_lookup_id"), F.col("record").alias("prev_record")), "prev_lookup_id")
    keys = F.array_distinct(F.concat(F.map_keys("record"), F.map_keys("prev_record")))
    changed = F.array_sort(F.filter(keys, lambda k: ~F.element_at("record", k).eqNullSafe(F.element_at("prev_record", k))))
    return both.select("symbol", "lookup_id", F.col("prev_lookup_id").alias("previous_lookup_id"),
                       changed.alias("changed_fields")).filter(F.size("changed_fields") > 0)


def fetch_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts per UTC day and outcome kind, with distinct symbols."""
    rows = records.unique_fetches(fetches(spark, base_dir))
    kind = F.when(F.col("error").isNull(), F.lit("OK")).otherwise(F.trim(F.substring_index("error", ":", 1)))
    return rows.select(local_date("requested_at", "UTC").alias("day"), kind.alias("kind"),
                       strip_ws("symbol").alias("symbol")) \
        .groupBy("day", "kind").agg(F.count("*").alias("attempts"), F.count_distinct("symbol").alias("symbols"))


# ---- attaching lookups to symbol lists and loading bronze -----------------------

def lookups_before(spark: SparkSession, base_dir: str, cutoff) -> DataFrame:
    """Per trimmed symbol, the largest lookup whose attempt 1 is before ``cutoff``."""
    f = fetches(spark, base_dir).filter((F.col("attempt") == 1) & (F.col("requested_at") < F.lit(cutoff)))
    return f.groupBy(strip_ws("symbol").alias("symbol")).agg(F.max("lookup_id").alias("lookup_id"))


def attach_profiles(symbols: DataFrame, chosen: DataFrame, attempts: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Join each symbol row to its chosen lookup's outcome and payload.

    Attempts are first narrowed to the chosen lookups with a semi-join, so
    the outcome aggregation only shuffles attempts that can be used; the
    chosen set has one row per symbol and the planner may broadcast it once
    its size is measured at run time.
    """
    wanted = attempts.join(chosen.select("lookup_id").distinct(), "lookup_id", "left_semi")
    outcomes = records.lookup_outcomes(wanted, keep=["error", "payload"])
    return symbols.join(chosen, symbol_col, "left").join(
        outcomes.select("lookup_id", "status", "error", "payload"), "lookup_id", "left")


def scrubbed_record() -> Column:
    """The payload's record without infinities, under the symbol that was asked for."""
    return records.with_symbol(records.payload_record("payload", scrub=True), scrub_infinity_text(F.col("symbol")))


def log_dropped(df: DataFrame, label: str) -> None:
    """Log how many lookups were dropped, by status (one small aggregate)."""
    for r in df.groupBy("status").count().collect():
        log.info("%s: %s lookups dropped as %s", label, r["count"], r.status)


def _end_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


def _latest_date(rows: DataFrame, exchange: str) -> dt.date | None:
    return rows.filter(F.col("exchange") == exchange).agg(F.max("file_date")).first()[0]


def screened_lookups(spark: SparkSession, base_dir: str, file_date: dt.date) -> DataFrame:
    """One day's screened NASDAQ symbols, each with its lookup's status and payload.

    Screening runs before any lookup is attached.
    """
    rows = read_table(spark, base_dir, "screener_rows").filter(
        (F.col("exchange") == "NASDAQ") & (F.col("file_date") == F.lit(file_date)))
    survivors = cleaning.screen_listings(rows, ())
    chosen = lookups_before(spark, base_dir, _end_of_day(file_date))
    return attach_profiles(survivors, chosen, fetches(spark, base_dir))


def load_profiles(profiles: DataFrame, lake: Lakehouse, name: str) -> str:
    """Land a profile batch by date and load bronze, replacing only its partitions."""
    landed = sinks.land_by_date(profiles, f"{lake.root}/landing/{name}")
    table = lake.table("bronze", name)
    sinks.overwrite_partitions(landed.select(*profiles.columns), table, lake.path("bronze", name),
                               "ingested_time", required=profiles.columns)
    return table


def land_typed(profiles_batch: DataFrame, path: str) -> list[tuple[str, bool]]:
    """Land a batch as a wide table: a column per payload field, numeric only
    when every non-null value of that field in the batch parses as a number."""
    fields = records.typed_fields(profiles_batch, "record")
    wide = records.wide_table(profiles_batch, "record", fields, ["lookup_id", "ingested_time"], TEXT_FIELDS)
    (wide.withColumn("batch_date", batch_date("ingested_time"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_date").parquet(path))
    return fields


def screened_profiles_to_bronze(spark: SparkSession, base_dir: str, file_date: dt.date | None = None,
                                batch_time: dt.datetime | None = None) -> DataFrame:
    """Screen one NASDAQ listing day, attach usable profiles, load bronze.

    Lookups that end as NO_DATA, FILTERED or ERROR are logged and dropped. The
    attached rows are stored once; all later steps read them.
    """
    day = file_date or _latest_date(read_table(spark, base_dir, "screener_rows"), "NASDAQ")
    t = utc(batch_time) if batch_time else dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    lake = Lakehouse(spark, new_run_dir(spark, "screened_profiles_to_bronze"), new_namespace("lk"))
    attached = sinks.staged(screened_lookups(spark, base_dir, day), f"{lake.root}/staging/nasdaq_lookups")
    batch = attached.filter(F.col("status") == "OK").select(
        "symbol", "lookup_id", scrubbed_record().alias("record"), F.lit(t).cast("timestamp").alias("ingested_time"))
    land_typed(batch, f"{lake.root}/landing/nasdaq_profiles_typed")
    table = load_profiles(batch, lake, "nasdaq_profiles")
    log_dropped(attached.filter(F.col("status") != "OK"), "nasdaq screened profiles")
    return spark.table(table).select(*PROFILE_COLUMNS)


def exchange_profiles(spark: SparkSession, base_dir: str, exchange: str, file_date: dt.date,
                      batch_time: dt.datetime, side_list: str | None = None) -> DataFrame:
    """Profile records of one day's NYSE or AMEX symbols.

    NYSE symbols are trimmed and NULL or ``^`` symbols removed (kept as a
    side list when ``side_list`` names a folder); AMEX symbols are only
    trimmed.
    """
    rows = read_table(spark, base_dir, "screener_rows").filter(
        (F.col("exchange") == exchange) & (F.col("file_date") == F.lit(file_date)))
    drop = exchange == "NYSE"
    if drop and side_list:
        cleaning.split_caret_symbols(rows, ()).filter(F.col("side") == "REMOVED") \
            .write.mode("overwrite").parquet(side_list)
    symbols = cleaning.clean_symbols(rows, drop)
    chosen = lookups_before(spark, base_dir, _end_of_day(file_date))
    attached = attach_profiles(symbols, chosen, fetches(spark, base_dir))
    usable = attached.filter(F.col("lookup_id").isNotNull() & F.col("error").isNull()) \
        .withColumn("record", records.payload_record("payload")).filter(F.col("record").isNotNull())
    return usable.select(F.lit(exchange).alias("exchange"), "symbol", "lookup_id",
                         records.with_symbol(F.col("record"), F.col("symbol")).alias("record"),
                         F.lit(utc(batch_time)).cast("timestamp").alias("ingested_time"))


def exchange_profiles_to_bronze(spark: SparkSession, base_dir: str, exchange: str = "NYSE",
                                file_date: dt.date | None = None, batch_time: dt.datetime | None = None) -> DataFrame:
    """Load one day's NYSE (or AMEX) profile records into the exchange's table."""
    day = file_date or _latest_date(read_table(spark, base_dir, "screener_rows"), exchange)
    t = utc(batch_time) if batch_time else dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    lake = Lakehouse(spark, new_run_dir(spark, "exchange_profiles_to_bronze"), new_namespace("lk"))
    prof = exchange_profiles(spark, base_dir, exchange, day, t, side_list=f"{lake.root}/removed/{exchange}")
    table = lake.table("bronze", f"{exchange.lower()}_profiles")
    sinks.overwrite_partitions(prof, table, lake.path("bronze", f"{exchange.lower()}_profiles"), "ingested_time")
    return spark.table(table).select("exchange", "symbol", "lookup_id", "record", "ingested_time")


# Listing dates that one pass of the replay finishes and records.
REPLAY_DATES = 20


def profile_fetch_replay(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Re-derive bronze NASDAQ profiles for every listing date, resumably.

    Finished dates are recorded in a small ledger table next to bronze; a
    restart skips them, and a rerun of a date replaces its partition. Dates
    are computed ``REPLAY_DATES`` at a time, each set in one distributed pass:
    the per-date cut-offs become a join on (symbol, date).
    """
    root = state_dir or new_run_dir(spark, "profile_fetch_replay")
    lake = Lakehouse(spark, root, new_namespace("lk"))
    ledger = f"{root}/ledger/finished_dates"
    rows = read_table(spark, base_dir, "screener_rows")
    todo = rows.select("file_date").distinct()
    if path_exists(spark, ledger):
        todo = todo.join(spark.read.parquet(ledger), "file_date", "left_anti")
    days = sorted(r.file_date for r in todo.collect())
    table, path = lake.table("bronze", "nasdaq_profiles"), lake.path("bronze", "nasdaq_profiles")
    for at in range(0, max(len(days), 1), REPLAY_DATES):
        part = spark.createDataFrame([(d,) for d in days[at : at + REPLAY_DATES]], "file_date date")
        sinks.overwrite_partitions(replay_profiles(spark, base_dir, part), table, path, "ingested_time")
        part.write.mode("append").parquet(ledger)
    return spark.table(table).select(*PROFILE_COLUMNS)


def replay_profiles(spark: SparkSession, base_dir: str, dates: DataFrame) -> DataFrame:
    """Screened NASDAQ profiles for several listing dates at once.

    For each (symbol, date), the lookup is the largest one whose attempt 1
    precedes the end of that date: an as-of maximum computed with the
    day-bucketed operator, never pairing every lookup with every date.
    """
    rows = read_table(spark, base_dir, "screener_rows").filter(F.col("exchange") == "NASDAQ") \
        .join(dates, "file_date", "left_semi")
    survivors = cleaning.screen_listings(rows, ("file_date",))
    probes = survivors.select("file_date", "symbol").distinct() \
        .withColumn("_cut", F.timestamp_micros((F.unix_date("file_date").cast("bigint") + 1) * MICROS_PER_DAY - 1))
    first = fetches(spark, base_dir).filter(F.col("attempt") == 1).select(
        strip_ws("symbol").alias("symbol"), "requested_at", "lookup_id")
    chosen = ordered.asof_max(probes, first, "symbol", "_cut", "requested_at", "lookup_id", "lookup_id",
                              ordered.day_bucket)
    picked = chosen.select("lookup_id").distinct()
    outcomes = records.lookup_outcomes(fetches(spark, base_dir).join(picked, "lookup_id", "left_semi"), ["payload"])
    att = survivors.join(chosen.drop("_cut"), ["file_date", "symbol"], "left") \
        .join(outcomes.select("lookup_id", "status", "payload"), "lookup_id", "left")
    usable = att.filter(F.col("status") == "OK")
    return usable.select("symbol", "lookup_id", scrubbed_record().alias("record"), day_start_utc("file_date").alias("ingested_time"))


# ---- reference SQL (DuckDB) for the jobs above; tables are views by name -------------

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_NUMERIC = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"

LOOKUP_OUTCOMES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM profile_fetches),
g AS (SELECT lookup_id,
             arg_max({{'e': error, 'p': payload, 's': symbol}}, attempt) AS l,
             CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
             arg_min(requested_at, attempt) AS first_requested_at
      FROM f GROUP BY lookup_id),
o AS (SELECT *, CASE WHEN json_valid(l.p) AND json_type(l.p::JSON) = 'OBJECT' THEN l.p END AS obj FROM g)
SELECT lookup_id, trim(l.s, {_WS}) AS symbol, attempts, first_requested_at,
       CASE WHEN l.e IS NOT NULL THEN 'ERROR'
            WHEN l.p IS NULL OR trim(l.p) IN ('null', '{{}}', '[]', '""', '0', 'false') THEN 'NO_DATA'
            WHEN obj IS NULL THEN 'ERROR'
            WHEN json_extract_string(obj, '$.marketCap') IS NULL
                 OR (json_type(obj, '$.marketCap') <> 'VARCHAR'
                     AND TRY_CAST(json_extract_string(obj, '$.marketCap') AS DOUBLE) = 0) THEN 'FILTERED'
            ELSE 'OK' END AS status
FROM o
"""

TOP_LOOKED_UP_SQL = f"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM profile_fetches),
s AS (SELECT trim(symbol, {_WS}) AS symbol, count(DISTINCT lookup_id) AS lookups, count(*) AS attempts,
             count(error) AS failed_attempts FROM f GROUP BY 1),
r AS (SELECT symbol, CAST(rank() OVER (ORDER BY lookups DESC) AS INTEGER) AS rank, lookups, attempts,
             failed_attempts FROM s)
SELECT * FROM r WHERE rank <= 20
"""

FETCH_ERROR_RATES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM profile_fetches)
SELECT CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS day,
       CASE WHEN error IS NULL THEN 'OK' ELSE trim(split_part(error, ':', 1)) END AS kind,
       count(*) AS attempts, count(DISTINCT trim(symbol, {_WS})) AS symbols
FROM f GROUP BY 1, 2
"""

BACKOFF_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM profile_fetches),
o AS (SELECT lookup_id, attempt, requested_at, error,
             row_number() OVER w AS pos, count(*) OVER (PARTITION BY lookup_id) AS n,
             lead(requested_at) OVER w AS next_at, lead(attempt) OVER w AS next_attempt
      FROM f WINDOW w AS (PARTITION BY lookup_id ORDER BY attempt, requested_at, error IS NULL)),
p AS (SELECT lookup_id,
             max(n) > 3 AS too_many,
             bool_or(attempt <> pos) AS gap,
             bool_or(next_attempt = attempt + 1
                     AND epoch_us(next_at) - epoch_us(requested_at) < pow(2, attempt - 1) * 1000000) AS early,
             bool_or(next_at IS NOT NULL AND pos < n AND error IS NULL) AS after_success
      FROM o GROUP BY lookup_id)
SELECT lookup_id, 'TOO_MANY' AS issue FROM p WHERE too_many
UNION ALL SELECT lookup_id, 'GAP' FROM p WHERE gap
UNION ALL SELECT lookup_id, 'EARLY' FROM p WHERE early
UNION ALL SELECT lookup_id, 'AFTER_SUCCESS' FROM p WHERE after_success
"""

FIELD_UNION_SQL = f"""
WITH r AS (SELECT DISTINCT ON (fetch_id) fetch_id, payload FROM profile_fetches
           WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
kv AS (SELECT payload, unnest(json_keys(payload)) AS field FROM r),
v AS (SELECT field, json_extract(payload, '$."' || field || '"') AS j FROM kv),
t AS (SELECT field, json_type(j) AS ty,
             CASE WHEN json_type(j) = 'VARCHAR' THEN json_extract_string(j, '$') ELSE CAST(j AS VARCHAR) END AS txt
      FROM v),
c AS (SELECT field, ty <> 'NULL' AND txt NOT IN ('Infinity', '-Infinity', 'inf', '-inf') AS nn, txt FROM t)
SELECT field, count(*) AS present, count(*) FILTER (WHERE nn) AS non_null,
       count(*) FILTER (WHERE nn AND regexp_full_match(txt, {_NUMERIC})) AS numeric,
       count(*) FILTER (WHERE nn) > 0
         AND count(*) FILTER (WHERE nn AND regexp_full_match(txt, {_NUMERIC})) = count(*) FILTER (WHERE nn)
         AS all_numeric
FROM c GROUP BY field
"""
