"""Company dimension: dated type-2 history on (company_symbol, exchange_key)."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws
from layerkit.operators import digests, history, sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.plans import defaults
from layerkit.plans.profiles import ok_lookups
from layerkit.sources.tables import read_table
from layerkit.workspace import new_namespace, new_run_dir

KEYS = ["company_symbol", "exchange_key"]
SOURCE_COLUMNS = ["company_symbol", "exchange_key", "created_at", "company_shortname", "company_fullname",
                  "industry_key", "phone", "website", "country_key", "currency_key"]
DIM_DDL = (
    "company_key bigint, company_symbol string, company_shortname string, company_fullname string, "
    "company_display string, industry_key int, business_description string, exchange_key int, "
    "location_key int, previous_name string, name_change_date date, phone string, fax_number string, "
    "website string, ipo_date date, country_key int, currency_key string, created_at timestamp, "
    "updated_at timestamp, is_current boolean, effective_date date, expiry_date date")
DIM_COLUMNS = [c.strip().split(" ")[0] for c in DIM_DDL.split(",")]


def dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dim_company").select(*DIM_COLUMNS)


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "company_changes").select(*SOURCE_COLUMNS)


def new_or_changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming rows whose key is unseen or newer than its current row."""
    return history.new_or_changed(changes(spark, base_dir), dimension(spark, base_dir), KEYS)


def expire_current_rows(spark: SparkSession, base_dir: str, run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """The dimension with changed keys' current rows closed at ``run_date``."""
    hits = history.new_or_changed(changes(spark, base_dir), dimension(spark, base_dir), KEYS)
    changed = hits.filter(~F.col("is_new"))
    return history.expire_current(dimension(spark, base_dir), changed, KEYS, run_date)


def company_scd2_dated(spark: SparkSession, base_dir: str, run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """Apply the company batch to the dated dimension and write it by effective date.

    The next state is staged before it replaces the table.
    """
    root = new_run_dir(spark, "company_scd2_dated")
    lake = Lakehouse(spark, root, new_namespace("lk"))
    nxt = history.scd2_dated(dimension(spark, base_dir), changes(spark, base_dir), KEYS, run_date)
    table, path = lake.table("gold", "dim_company"), lake.path("gold", "dim_company")
    sinks.replace_staged(nxt.select(*DIM_COLUMNS), table, path, f"{root}/staging/dim_company", "effective_date")
    return spark.table(table).select(*DIM_COLUMNS)


def company_load_differences(spark: SparkSession, base_dir: str, run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """Rows that a load of the company batch takes out of the dimension or puts into it.

    Both states are stored with digests, and only parts with different digests are compared.
    """
    root = new_run_dir(spark, "company_load_differences")
    before = dimension(spark, base_dir)
    after = history.scd2_dated(before, changes(spark, base_dir), KEYS, run_date).select(*DIM_COLUMNS)
    for state, name in ((before, "before"), (after, "after")):
        digests.store_with_digests(state, KEYS, f"{root}/{name}")
    return digests.stored_differences(spark, f"{root}/before", f"{root}/after")


def company_dim_day_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dimension partitioned by effective date; count rows per partition."""
    lake = Lakehouse(spark, new_run_dir(spark, "company_dim_day_partitions"), new_namespace("lk"))
    table, path = lake.table("gold", "dim_company"), lake.path("gold", "dim_company")
    sinks.declare_table(spark, table, DIM_DDL, path, ["effective_date"])
    order = spark.table(table).columns
    sinks.insert_by_position(dimension(spark, base_dir).select(*order), table, "effective_date")
    return spark.table(table).groupBy("effective_date").agg(F.count("*").alias("rows"))


def dimension_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many keys of each history dimension carry 1, 2, ... versions."""
    def summary(dim: DataFrame, keys: list[str], label: str) -> DataFrame:
        per_key = dim.groupBy(*keys).agg(F.count("*").alias("versions"),
                                         F.count(F.when(F.col("is_current"), 1)).alias("_cur"))
        return per_key.groupBy("versions").agg(
            F.count("*").alias("keys"), F.count(F.when(F.col("_cur") == 1, 1)).alias("current_keys")) \
            .select(F.lit(label).alias("dimension"), "versions", "keys", "current_keys")

    cust = read_table(spark, base_dir, "dim_customer")
    comp = read_table(spark, base_dir, "dim_company")
    return summary(cust, ["customer_id"], "customer").unionByName(summary(comp, KEYS, "company"))


# Legal forms at the end of company names, in lower case and without punctuation.
LEGAL_FORMS = ("incorporated|inc|corporation|corp|company|co|limited|ltd|llc|lp|plc|ag|gmbh|kg|se|sa|s a|nv|n v|bv|b v|"
               "ab|asa|oyj|spa|s p a")
# How much each kind of agreement says about two records being the same company.
EVIDENCE_WEIGHTS = {"name": 1, "phone": 2, "website": 3}


def _plain_name(c: Column) -> Column:
    """Letters and digits of any script, in lower case, without legal forms at the end."""
    words = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.replace(F.regexp_replace(words, f"( ({LEGAL_FORMS}))+$", ""), F.lit(" "), F.lit(""))


def _host(c: Column) -> Column:
    return F.regexp_replace(F.lower(strip_ws(c)), r"^[a-z]+://|[/?#:].*$", "")


def identity_columns(names: list[Column], phone: Column, website: Column) -> list[Column]:
    """Comparable forms of a company's names, phone and website; NULL where nothing is left."""
    plain = F.array_distinct(F.array_compact(F.array(*[F.nullif(_plain_name(n), F.lit("")) for n in names])))
    return [F.array_sort(plain).alias("names"),
            F.nullif(F.regexp_replace(phone, r"[^0-9]", ""), F.lit("")).alias("phone"),
            F.nullif(F.regexp_replace(_host(website), r"^www\.", ""), F.lit("")).alias("website")]


def _evidence(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each combination of name, phone and website that a record states."""
    no_name = F.array(F.lit(None).cast("string"))
    named = rows.select(*keep, "phone", "website", F.explode(F.concat("names", no_name)).alias("name"))
    found = []
    for size in range(1, len(EVIDENCE_WEIGHTS) + 1):
        for kinds in combinations(EVIDENCE_WEIGHTS, size):
            value = F.concat(F.lit(" ".join(kinds)), *[F.concat(F.lit("|"), F.col(k)) for k in kinds])
            found.append(F.struct(
                F.lit(sum(EVIDENCE_WEIGHTS[k] for k in kinds)).alias("weight"),
                F.array(*map(F.lit, kinds)).alias("matched_on"),
                (value if "name" in kinds else F.when(F.col("name").isNull(), value)).alias("value")))
    return named.select(*keep, F.inline(F.array(*found))).filter(F.col("value").isNotNull())


def match_companies(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    """Find the company that each profile describes, without using symbols.

    Both inputs have ``names`` (an array), ``phone`` and ``website``; companies
    also have ``company_key`` and ``company_symbol``. Profiles keep their columns.
    The score is the weight of what agrees, divided by the number of companies
    that share it, so common values count less but are never left out. The
    highest score wins, then the smaller ``company_key``. Profiles without any
    agreement have no row.

    Companies are first reduced to one row per shared value and profiles to
    their distinct identities, so neither a common value nor a ticker with
    many lookups multiplies rows. Profiles are stored first, because they are
    read twice and taking their payloads apart costs most of the time.
    """
    holders = _evidence(companies, "company_key", "company_symbol").groupBy("value").agg(
        F.min(F.struct("company_key", "company_symbol")).alias("company"),
        F.count_distinct("company_key").alias("sharing"))
    identified = sinks.staged(profiles.withColumn("identity", F.to_json(F.struct("names", "phone", "website"))),
                              new_run_dir(profiles.sparkSession, "identified-profiles"))
    distinct = identified.select("identity", "names", "phone", "website").distinct()
    scored = _evidence(distinct, "identity").join(holders, "value").select(
        "identity", "company.*", "matched_on", (F.col("weight") / F.col("sharing")).alias("score"))
    best = scored.groupBy("identity").agg(F.max_by(
        F.struct("company_key", "company_symbol", "score", "matched_on"),
        F.struct("score", -F.col("company_key"), "matched_on")).alias("best"))
    return identified.join(best, "identity").select(*profiles.columns, "best.*")


def identified_lookups(lookups: DataFrame, *keep: str) -> DataFrame:
    """What the record of each lookup says about the company, in comparable form."""
    record = F.col("record")
    return lookups.select(*keep, *identity_columns([record["longName"], record["shortName"]], record["phone"], record["website"]))


def identified_companies(companies: DataFrame, *keep: str) -> DataFrame:
    """Names, phone and website of dimension rows, in comparable form."""
    return companies.select(*keep, *identity_columns([F.col("company_fullname"), F.col("company_shortname")],
                                                     F.col("phone"), F.col("website")))


def company_entity_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match usable profile records to current companies by name, phone and website.

    ``symbol_agrees`` tells whether the company also has the profile's symbol.
    """
    lookups = ok_lookups(spark, base_dir).withColumn("payload_symbol", strip_ws(F.col("record")["symbol"]))
    companies = identified_companies(dimension(spark, base_dir).filter("is_current"), "company_key", "company_symbol")
    return match_companies(identified_lookups(lookups, "lookup_id", "symbol", "payload_symbol"), companies).select(
        "lookup_id", "symbol", "payload_symbol", "company_key", "company_symbol", "score", "matched_on",
        (F.col("company_symbol") == F.col("symbol")).alias("symbol_agrees"))


# ---- reference SQL (DuckDB) for the jobs above; tables are views by name -------------

_SOURCE = ("c.company_symbol, c.exchange_key, c.created_at, c.company_shortname, c.company_fullname, "
           "c.industry_key, c.phone, c.website, c.country_key, c.currency_key")

NEW_OR_CHANGED_SQL = f"""
SELECT {_SOURCE}, true AS is_new FROM company_changes c
WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.company_symbol = c.company_symbol
                  AND d.exchange_key = c.exchange_key)
UNION ALL
SELECT {_SOURCE}, false AS is_new FROM company_changes c JOIN dim_company d
  ON d.company_symbol = c.company_symbol AND d.exchange_key = c.exchange_key
WHERE d.is_current AND d.created_at < c.created_at
"""

EXPIRED_COMPANY_ROWS_SQL = f"""
WITH ch AS (SELECT DISTINCT c.company_symbol, c.exchange_key FROM company_changes c JOIN dim_company d
              ON d.company_symbol = c.company_symbol AND d.exchange_key = c.exchange_key
            WHERE d.is_current AND d.created_at < c.created_at)
SELECT d.company_key, d.company_symbol, d.company_shortname, d.company_fullname, d.company_display,
       d.industry_key, d.business_description, d.exchange_key, d.location_key, d.previous_name,
       d.name_change_date, d.phone, d.fax_number, d.website, d.ipo_date, d.country_key, d.currency_key,
       d.created_at, d.updated_at,
       CASE WHEN ch.company_symbol IS NOT NULL AND d.is_current THEN false ELSE d.is_current END AS is_current,
       d.effective_date,
       CASE WHEN ch.company_symbol IS NOT NULL AND d.is_current THEN DATE '2026-01-01' ELSE d.expiry_date END
         AS expiry_date
FROM dim_company d LEFT JOIN ch ON ch.company_symbol = d.company_symbol AND ch.exchange_key = d.exchange_key
"""

DAY_PARTITION_COUNTS_SQL = "SELECT effective_date, count(*) AS rows FROM dim_company GROUP BY effective_date"

VERSION_COUNTS_SQL = """
WITH c AS (SELECT count(*) AS versions, count(*) FILTER (WHERE is_current) AS cur
           FROM dim_customer GROUP BY customer_id),
k AS (SELECT count(*) AS versions, count(*) FILTER (WHERE is_current) AS cur
      FROM dim_company GROUP BY company_symbol, exchange_key)
SELECT 'customer' AS dimension, versions, count(*) AS keys, count(*) FILTER (WHERE cur = 1) AS current_keys
FROM c GROUP BY versions
UNION ALL
SELECT 'company', versions, count(*), count(*) FILTER (WHERE cur = 1) FROM k GROUP BY versions
"""
