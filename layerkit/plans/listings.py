"""Exchange screener listings: symbol cleaning, screening and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws
from layerkit.operators import cleaning
from layerkit.sources.tables import read_table

KEYS = ["file_date", "exchange"]


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "screener_rows")


def trim_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing symbol with surrounding white space removed."""
    return listings(spark, base_dir).select(*KEYS, strip_ws("symbol").alias("symbol"))


def split_caret_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed symbols flagged CLEAN, or REMOVED when they contain ``^``."""
    return cleaning.split_caret_symbols(listings(spark, base_dir), KEYS)


def screen_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that pass the seven screening rules, with trimmed symbols."""
    return cleaning.screen_listings(listings(spark, base_dir), KEYS)


def screen_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed by each screening rule, and survivors, per file and exchange."""
    return cleaning.screen_funnel(listings(spark, base_dir), KEYS)


def _symbol_sets(rows: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed symbols per (exchange, file_date)."""
    s = strip_ws("symbol")
    return rows.filter(F.col("symbol").isNotNull()).select("exchange", "file_date", s.alias("symbol")) \
        .filter(F.col("symbol") != "").distinct()


def listing_daily_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols added to or removed from each exchange's listing since its previous file.

    The previous-file window runs over one row per (exchange, file date);
    set differences are anti-joins on (exchange, date, symbol).
    """
    rows = listings(spark, base_dir)
    dates = rows.select("exchange", "file_date").distinct()
    w = Window.partitionBy("exchange").orderBy("file_date")
    pairs = dates.select("exchange", "file_date", F.lag("file_date").over(w).alias("prev_date")) \
        .filter(F.col("prev_date").isNotNull())
    sets = _symbol_sets(rows)
    cur = sets.join(pairs, ["exchange", "file_date"])
    prev = sets.select("exchange", F.col("file_date").alias("prev_date"), "symbol")
    added = cur.join(prev, ["exchange", "prev_date", "symbol"], "left_anti") \
        .select("exchange", "file_date", "symbol", F.lit("ADDED").alias("change"))
    prev_on = prev.join(pairs, ["exchange", "prev_date"])
    removed = prev_on.join(sets, ["exchange", "file_date", "symbol"], "left_anti") \
        .select("exchange", "file_date", "symbol", F.lit("REMOVED").alias("change"))
    return added.unionByName(removed)


def sector_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing sectors predicted as the industry's most frequent sector.

    Training counts are one row per (industry, sector); the learned table has
    one row per industry. Spark broadcasts it if its measured size allows;
    otherwise the adaptive skew join splits the rows of a large industry.
    """
    rows = listings(spark, base_dir)
    counts = rows.filter(F.col("sector").isNotNull() & F.col("industry").isNotNull()) \
        .groupBy("industry", "sector").agg(F.count("*").alias("n"))
    learned = counts.groupBy("industry").agg(
        F.min_by("sector", F.struct((-F.col("n")).alias("neg_n"), F.col("sector"))).alias("predicted_sector"))
    targets = rows.filter(F.col("sector").isNull() & F.col("industry").isNotNull()) \
        .select(*KEYS, "symbol", "industry")
    return targets.join(learned, "industry", "left") \
        .select(*KEYS, "symbol", "industry", "predicted_sector")


def screened_with_values(rows: DataFrame) -> DataFrame:
    return rows.filter(cleaning.passes_screen()).select(
        *KEYS, strip_ws("symbol").alias("symbol"), "sector", "market_cap")


def sector_market_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screened listings and market capitalisation per listing date and sector."""
    collapsed = screened_with_values(listings(spark, base_dir)).distinct()
    return collapsed.groupBy("file_date", "sector").agg(
        F.count_distinct("symbol").alias("listings"),
        F.sum("market_cap").alias("total_cap"),
        F.max("market_cap").alias("max_cap"))


def sector_index_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A chained, capitalisation-weighted index per sector over all listing dates, 100 on its first date.

    From one of the sector's dates to the next, the level moves with the total
    capitalisation of the shares that are in the sector on both, so shares that
    join or leave do not move it. Shares meet their previous value by equality;
    only one row per sector and date is chained in order.
    """
    rows = screened_with_values(listings(spark, base_dir)).filter(F.col("market_cap") < float("inf"))
    shares = rows.groupBy(*KEYS, "symbol").agg(F.min(F.struct((-F.col("market_cap")).alias("minus_cap"), "sector")).alias("best")) \
        .select(*KEYS, "symbol", "best.sector", (-F.col("best.minus_cap")).alias("cap"))
    in_order = Window.partitionBy("sector").orderBy("file_date")
    dates = shares.groupBy("sector", "file_date").agg(F.count("*").alias("shares")) \
        .withColumn("previous_date", F.lag("file_date").over(in_order))
    before = shares.select("exchange", "symbol", "sector", F.col("file_date").alias("previous_date"), F.col("cap").alias("previous_cap"))
    moves = shares.join(dates.drop("shares"), ["sector", "file_date"]).join(before, ["exchange", "symbol", "sector", "previous_date"]) \
        .groupBy("sector", "file_date").agg(F.count("*").alias("carried"), (F.sum("cap") / F.sum("previous_cap")).alias("move"))
    chained = dates.join(moves, ["sector", "file_date"], "left")
    level = 100 * F.product(F.coalesce("move", F.lit(1.0))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return chained.select("sector", "file_date", level.alias("level"), "shares", F.coalesce("carried", F.lit(0)).alias("carried"))


# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct symbol counts per listing date and exchange.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per group and task instead of the symbols.
    """
    rows = listings(spark, base_dir)
    return rows.groupBy(*KEYS).agg(
        F.approx_count_distinct(strip_ws("symbol"), DISTINCT_RSD).alias("symbols_estimate"))


def approx_market_cap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile market cap per sector over screened listings."""
    rows = screened_with_values(listings(spark, base_dir))
    q = F.percentile_approx("market_cap", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("sector").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "sector", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ---- reference SQL (DuckDB) for the jobs above; tables are views by name -------------

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_TRIMMED = f"trim(symbol, {_WS})"
_RULES = [
    "symbol IS NOT NULL",
    "coalesce(NOT contains(symbol, '^'), false)",
    "coalesce(NOT regexp_matches(name, '(?i)(warrant|rights|units)'), true)",
    "coalesce(industry <> 'Blank Checks', true)",
    "coalesce(NOT isnan(market_cap) AND market_cap > 50000000, false)",
    "sector IS NOT NULL AND industry IS NOT NULL",
    "coalesce(volume > 10000, false)",
]
_PASSES = " AND ".join(f"({r})" for r in _RULES)
_FIRST_FAILED = "CASE " + " ".join(f"WHEN NOT ({r}) THEN {i}" for i, r in enumerate(_RULES, 1)) + " ELSE 0 END"

TRIMMED_SYMBOLS_SQL = f"SELECT file_date, exchange, {_TRIMMED} AS symbol FROM screener_rows"

CARET_SPLIT_SQL = f"""
SELECT file_date, exchange, {_TRIMMED} AS symbol,
       CASE WHEN contains(symbol, '^') THEN 'REMOVED' ELSE 'CLEAN' END AS side
FROM screener_rows WHERE symbol IS NOT NULL
"""

SCREENED_LISTINGS_SQL = f"SELECT file_date, exchange, {_TRIMMED} AS symbol FROM screener_rows WHERE {_PASSES}"

SCREEN_FUNNEL_SQL = f"""
SELECT file_date, exchange, count(*) AS rows,
       {", ".join(f"count(*) FILTER (WHERE r = {i}) AS failed_{i}" for i in range(1, 8))},
       count(*) FILTER (WHERE r = 0) AS passed
FROM (SELECT file_date, exchange, {_FIRST_FAILED} AS r FROM screener_rows)
GROUP BY file_date, exchange
"""

_SETS = f"""
sets AS (SELECT DISTINCT exchange, file_date, {_TRIMMED} AS symbol FROM screener_rows
         WHERE symbol IS NOT NULL AND {_TRIMMED} <> ''),
pairs AS (SELECT exchange, file_date, prev_date FROM (
            SELECT exchange, file_date, lag(file_date) OVER (PARTITION BY exchange ORDER BY file_date) AS prev_date
            FROM (SELECT DISTINCT exchange, file_date FROM screener_rows)) WHERE prev_date IS NOT NULL)
"""

LISTING_DAILY_DIFF_SQL = f"""
WITH {_SETS}
SELECT p.exchange, p.file_date, c.symbol, 'ADDED' AS change
FROM pairs p JOIN sets c ON c.exchange = p.exchange AND c.file_date = p.file_date
WHERE NOT EXISTS (SELECT 1 FROM sets o WHERE o.exchange = p.exchange AND o.file_date = p.prev_date
                  AND o.symbol = c.symbol)
UNION ALL
SELECT p.exchange, p.file_date, o.symbol, 'REMOVED' AS change
FROM pairs p JOIN sets o ON o.exchange = p.exchange AND o.file_date = p.prev_date
WHERE NOT EXISTS (SELECT 1 FROM sets c WHERE c.exchange = p.exchange AND c.file_date = p.file_date
                  AND c.symbol = o.symbol)
"""

SECTOR_BACKFILL_SQL = """
WITH counts AS (SELECT industry, sector, count(*) AS n FROM screener_rows
                WHERE sector IS NOT NULL AND industry IS NOT NULL GROUP BY industry, sector),
learned AS (SELECT industry, arg_min(sector, (-n, sector)) AS predicted_sector FROM counts GROUP BY industry)
SELECT r.file_date, r.exchange, r.symbol, r.industry, l.predicted_sector
FROM screener_rows r LEFT JOIN learned l ON l.industry = r.industry
WHERE r.sector IS NULL AND r.industry IS NOT NULL
"""

SECTOR_MARKET_CAP_SQL = f"""
SELECT file_date, sector, count(DISTINCT symbol) AS listings, sum(market_cap) AS total_cap,
       max(market_cap) AS max_cap
FROM (SELECT DISTINCT file_date, exchange, {_TRIMMED} AS symbol, sector, market_cap
      FROM screener_rows WHERE {_PASSES})
GROUP BY file_date, sector
"""

SECTOR_INDEX_SQL = f"""
WITH s AS (SELECT exchange, {_TRIMMED} AS symbol, file_date, sector, market_cap AS cap FROM screener_rows
           WHERE {_PASSES} AND NOT isinf(market_cap)
           QUALIFY row_number() OVER (PARTITION BY exchange, {_TRIMMED}, file_date ORDER BY market_cap DESC, sector) = 1),
d AS (SELECT sector, file_date, count(*) AS shares, lag(file_date) OVER (PARTITION BY sector ORDER BY file_date) AS prev
      FROM s GROUP BY sector, file_date),
m AS (SELECT d.sector, d.file_date, any_value(d.shares) AS shares, count(p.cap) AS carried,
             coalesce(sum(n.cap) FILTER (WHERE p.cap IS NOT NULL) / sum(p.cap), 1) AS move
      FROM d JOIN s n ON n.sector = d.sector AND n.file_date = d.file_date
      LEFT JOIN s p ON p.sector = d.sector AND p.file_date = d.prev AND p.symbol = n.symbol AND p.exchange = n.exchange
      GROUP BY d.sector, d.file_date)
SELECT sector, file_date, 100 * product(move) OVER (PARTITION BY sector ORDER BY file_date) AS level, shares, carried FROM m
"""

LISTING_STREAM_COUNTS_SQL = f"""
SELECT file_date, exchange, count(*) AS rows,
       count(DISTINCT CASE WHEN {_TRIMMED} <> '' THEN {_TRIMMED} END) AS symbols
FROM screener_rows GROUP BY file_date, exchange
"""
