"""Screening, cleaning, deduplication and projection of landed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws, upper_unicode

# Bronze -> silver country column names, in the fixed silver order.
SILVER_COUNTRY_NAMES = {
    "country": "COUNTRY_NAME",
    "country_common": "COUNTRY_FULL_NAME",
    "iso2": "COUNTRY_ISO_CODE_2",
    "iso3": "COUNTRY_ISO_CODE_3",
    "iso_num": "COUNTRY_NUM_CODE",
    "ingested_time": "INGESTED_TIME",
}

# Listing names that mark warrants, rights and units, matched as substrings
# in any letter case (so "Brightspring" also matches "rights").
EXCLUDED_NAME_PATTERN = "(?i)(warrant|rights|units)"
# Industry label of blank-check companies.
BLANK_CHECKS = "Blank Checks"
# Minimum market capitalisation and volume, both exclusive.
MIN_MARKET_CAP = 50_000_000.0
MIN_VOLUME = 10_000


def require_columns(df: DataFrame, required: str | Iterable[str]) -> DataFrame:
    """Pass ``df`` through unchanged when it has every required column.

    Names match case-sensitively. Raises ``ValueError`` naming every
    missing column otherwise. Only the schema is inspected; no job runs.
    """
    names = [required] if isinstance(required, str) else list(required)
    present = set(df.columns)
    missing = [c for c in names if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def screening_rules(symbol="symbol", name="name", industry="industry", market_cap="market_cap",
                    sector="sector", volume="volume") -> list[Column]:
    """The seven listing rules as NULL-safe boolean columns, in order.

    1 symbol present; 2 no ``^`` in symbol; 3 name free of warrant, rights
    and units (a NULL name passes); 4 industry not ``Blank Checks``;
    5 market cap above 50 million (NaN and NULL fail); 6 sector and industry
    present; 7 volume above 10,000 (NULL fails).
    """
    s, n, ind = F.col(symbol), F.col(name), F.col(industry)
    cap, sec, vol = F.col(market_cap), F.col(sector), F.col(volume)
    return [
        s.isNotNull(),
        F.coalesce(~s.contains("^"), F.lit(False)),
        F.coalesce(~n.rlike(EXCLUDED_NAME_PATTERN), F.lit(True)),
        F.coalesce(ind != BLANK_CHECKS, F.lit(True)),
        F.coalesce(~F.isnan(cap) & (cap > MIN_MARKET_CAP), F.lit(False)),
        sec.isNotNull() & ind.isNotNull(),
        F.coalesce(vol > MIN_VOLUME, F.lit(False)),
    ]


def passes_screen() -> Column:
    rules = screening_rules()
    out = rules[0]
    for r in rules[1:]:
        out = out & r
    return out


def screen_listings(rows: DataFrame, keep: Sequence[str] = ("file_date", "exchange")) -> DataFrame:
    """Keep ordinary, liquid listings and return their trimmed symbols.

    One filter of built-in predicates: it stays inside whole-stage code
    generation and its NULL checks reach the Parquet scan. Repeats are kept.
    """
    return rows.filter(passes_screen()).select(*keep, strip_ws("symbol").alias("symbol"))


def first_failed_rule() -> Column:
    """Number of the first screening rule a row fails, 0 when it passes."""
    out = F.lit(0)
    for i, r in reversed(list(enumerate(screening_rules(), start=1))):
        out = F.when(~r, F.lit(i)).otherwise(out)
    return out


def screen_funnel(rows: DataFrame, by: Sequence[str] = ("file_date", "exchange")) -> DataFrame:
    """Rows charged to the first rule they fail, counted per group."""
    rule = first_failed_rule()
    aggs = [F.count("*").alias("rows")]
    aggs += [F.count(F.when(rule == i, 1)).alias(f"failed_{i}") for i in range(1, 8)]
    aggs.append(F.count(F.when(rule == 0, 1)).alias("passed"))
    return rows.groupBy(*by).agg(*aggs)


def split_caret_symbols(rows: DataFrame, keep: Sequence[str] = ("file_date", "exchange")) -> DataFrame:
    """Trimmed symbols of rows with a symbol, flagged REMOVED when they hold ``^``."""
    return rows.filter(F.col("symbol").isNotNull()).select(
        *keep,
        strip_ws("symbol").alias("symbol"),
        F.when(F.col("symbol").contains("^"), "REMOVED").otherwise("CLEAN").alias("side"),
    )


def clean_symbols(rows: DataFrame, drop_caret: bool, keep: Sequence[str] = ()) -> DataFrame:
    """Trim symbols; when ``drop_caret``, also drop NULL and ``^`` symbols."""
    out = rows.select(*keep, strip_ws("symbol").alias("symbol"))
    if drop_caret:
        out = out.filter(F.col("symbol").isNotNull() & ~F.col("symbol").contains("^"))
    return out


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs in the same column count as equal."""
    return df.dropDuplicates()


def rename_to_silver(df: DataFrame) -> DataFrame:
    """Bronze country columns renamed and projected in the silver order."""
    require_columns(df, list(SILVER_COUNTRY_NAMES))
    return df.select(*[F.col(a).alias(b) for a, b in SILVER_COUNTRY_NAMES.items()])


def filter_upper_contains(df: DataFrame, letter: str = "A") -> DataFrame:
    """Countries with an ISO-3 code whose upper-cased name contains ``letter``."""
    up = upper_unicode("country")
    return (df.filter(F.col("iso3").isNotNull())
              .select("iso2", "iso3", "country", up.alias("country_uppercase"))
              .filter(F.col("country_uppercase").contains(letter)))


def row_counts_per_batch(df: DataFrame, batch: str = "ingested_time") -> DataFrame:
    """Rows and distinct whole rows of each batch.

    Distinct rows come from a whole-row ``groupBy`` whose key includes the
    batch column, followed by a count per batch: two partial aggregations
    instead of a distinct count that would gather whole rows per batch.
    """
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    counts = per_row.groupBy(batch).agg(
        F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
    return counts.select(batch, "rows", "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated total order, ranked 1..n.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n``
    rows and only those reach the final merge, so the full table is never
    sorted or gathered.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)
