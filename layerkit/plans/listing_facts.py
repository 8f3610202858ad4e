"""Dated listing facts: exchange listings with clean numbers, linked to company versions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws
from layerkit.operators import sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.sources.tables import read_table
from layerkit.workspace import new_namespace, new_run_dir

log = logging.getLogger(__name__)

# The company dimension's key of each exchange.
EXCHANGE_KEYS = {"NASDAQ": 1, "NYSE": 2, "AMEX": 3}
FACT_COLUMNS = ["file_date", "exchange", "symbol", "company_key", "last_sale", "net_change", "pct_change",
                "market_cap", "volume"]
# Plain decimal numbers, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def number_in_text(column: str, marks: str) -> Column:
    """The text without ``marks`` as a double; NULL if that is no number."""
    plain = strip_ws(F.translate(column, marks, ""))
    return F.when(plain.rlike(_NUMBER), plain.cast("double"))


def clean_listings(rows: DataFrame) -> DataFrame:
    """One typed row per (file_date, exchange, symbol).

    Symbols are trimmed; rows without one are left out. NaN counts as NULL.
    Where rows of a listing differ, the one with the greatest volume wins, then
    market_cap, last_sale, net_change and pct_change, NULLs lowest.
    """
    def known(column: str) -> Column:
        return F.when(~F.isnan(column), F.col(column)).alias(column)

    typed = rows.select("file_date", "exchange", strip_ws("symbol").alias("symbol"), "volume", known("market_cap"),
                        number_in_text("last_sale", "$,").alias("last_sale"), known("net_change"),
                        number_in_text("pct_change", "%,").alias("pct_change")).filter("symbol != ''")
    best = F.max(F.struct("volume", "market_cap", "last_sale", "net_change", "pct_change")).alias("best")
    return typed.groupBy("file_date", "exchange", "symbol").agg(best).select("file_date", "exchange", "symbol", "best.*")


def company_versions_on(dim: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The company version that is valid on each date: file_date, exchange, symbol, company_key.

    A version is valid from its effective date until before its expiry date; of
    several the latest counts, then the largest key. Each version is listed once
    for each date it covers, so the result is about as large as that many days of
    listings, and listings join it by equality: versions and listings of a symbol
    never form pairs.
    """
    day = F.filter(F.lit(dates).cast("array<date>"), lambda d: (F.col("effective_date") <= d) & (
        F.col("expiry_date").isNull() | (F.col("expiry_date") > d)))
    exchange = F.create_map(*[F.lit(v) for name, key in EXCHANGE_KEYS.items() for v in (key, name)])
    return dim.select(F.explode(day).alias("file_date"), exchange[F.col("exchange_key")].alias("exchange"),
                      F.col("company_symbol").alias("symbol"), "effective_date", "company_key") \
        .groupBy("file_date", "exchange", "symbol") \
        .agg(F.max(F.struct("effective_date", "company_key"))["company_key"].alias("company_key"))


def load_listing_facts(rows: DataFrame, dim: DataFrame, lake: Lakehouse) -> str:
    """Load the file dates in ``rows`` into the fact table, replacing only these.

    Rows without a symbol are set aside, and listings without a company version
    are reported, each in a folder partitioned like the fact table.
    """
    spark = rows.sparkSession
    # One value per file date; the listings stay where they are.
    dates = sorted(r.file_date for r in rows.select("file_date").distinct().collect())
    table, path = lake.table("gold", "fact_listing"), lake.path("gold", "fact_listing")
    facts = clean_listings(rows).join(company_versions_on(dim, dates), ["file_date", "exchange", "symbol"], "left")
    sinks.overwrite_partitions(facts.select(*FACT_COLUMNS), table, path, "file_date")

    def replace_dates(df: DataFrame, folder: str) -> None:
        sinks.rebalanced(df, "file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("file_date").parquet(f"{lake.root}/{folder}/fact_listing")

    replace_dates(rows.filter(F.coalesce(strip_ws("symbol"), F.lit("")) == ""), "rejects")
    unlinked = spark.table(table).filter(F.col("file_date").isin(dates) & F.col("company_key").isNull())
    replace_dates(unlinked.select("file_date", "exchange", "symbol"), "reports")
    log.info("listing facts: %s file dates loaded", len(dates))
    return table


def listing_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all listings into the dated fact table, each linked to the company version valid that day."""
    lake = Lakehouse(spark, new_run_dir(spark, "listing_fact_load"), new_namespace("lk"))
    table = load_listing_facts(read_table(spark, base_dir, "screener_rows"), read_table(spark, base_dir, "dim_company"), lake)
    return spark.table(table).select(*FACT_COLUMNS)


# ---- reference SQL (DuckDB); tables are views by name -------------------------------

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

LISTING_FACTS_SQL = f"""
WITH typed AS (
  SELECT file_date, exchange, trim(symbol, {_WS}) AS symbol, volume,
         CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap,
         TRY_CAST(replace(replace(last_sale, '$', ''), ',', '') AS DOUBLE) AS last_sale,
         CASE WHEN NOT isnan(net_change) THEN net_change END AS net_change,
         TRY_CAST(replace(replace(pct_change, '%', ''), ',', '') AS DOUBLE) AS pct_change
  FROM screener_rows),
one AS (SELECT * FROM typed WHERE symbol <> '' QUALIFY row_number() OVER (
          PARTITION BY file_date, exchange, symbol
          ORDER BY volume DESC NULLS LAST, market_cap DESC NULLS LAST, last_sale DESC NULLS LAST,
                   net_change DESC NULLS LAST, pct_change DESC NULLS LAST) = 1)
SELECT file_date, exchange, symbol,
       (SELECT arg_max(company_key, (effective_date, company_key)) FROM dim_company d
        WHERE d.company_symbol = o.symbol AND d.effective_date <= o.file_date
          AND (d.expiry_date IS NULL OR d.expiry_date > o.file_date)
          AND d.exchange_key = CASE o.exchange WHEN 'NASDAQ' THEN 1 WHEN 'NYSE' THEN 2 WHEN 'AMEX' THEN 3 END) AS company_key,
       last_sale, net_change, pct_change, market_cap, volume
FROM one o
"""
