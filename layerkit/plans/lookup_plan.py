"""Which symbols the next profile lookup run should ask for, and in what order."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.times import day_start_utc, utc
from layerkit.operators import cleaning
from layerkit.operators.numbering import dense_sequence
from layerkit.plans.defaults import latest_value
from layerkit.plans.listings import listings
from layerkit.plans.members import members, pages
from layerkit.plans.profiles import fetches
from layerkit.sources import records


def _named(symbols: DataFrame) -> DataFrame:
    return symbols.filter("symbol != ''")


def listed_symbols(rows: DataFrame, before: dt.datetime) -> list[DataFrame]:
    """The symbols of each exchange's latest listing that began before an instant, cleaned as that exchange needs it."""
    past = rows.filter(day_start_utc("file_date") < F.lit(before))
    latest = past.groupBy("exchange").agg(F.max("file_date").alias("file_date"))
    current = past.join(latest, ["exchange", "file_date"], "left_semi")
    return [cleaning.screen_listings(current.filter("exchange = 'NASDAQ'"), ()),
            cleaning.clean_symbols(current.filter("exchange = 'NYSE'"), drop_caret=True),
            cleaning.clean_symbols(current.filter("exchange = 'AMEX'"), drop_caret=False)]


def member_symbols(page_rows: DataFrame, before: dt.datetime) -> DataFrame:
    """The members on the latest page fetched before an instant; pages without members do not count."""
    past = page_rows.filter(F.col("fetched_at") < F.lit(before))
    latest = _named(members(past)).agg(F.max_by("page_id", F.struct("fetched_at", "page_id"))).first()[0]
    return members(past.filter(F.col("page_id") == F.lit(latest))).select("symbol")


def plan_lookups(lists: list[DataFrame], attempts: DataFrame, before: dt.datetime) -> DataFrame:
    """Every symbol of ``lists`` once: those without a usable profile first, then the stalest.

    Lookups are reduced to one row per symbol before they meet the lists, so
    symbols with very many lookups cost no more than others.
    """
    each = [_named(symbols).select("symbol").distinct() for symbols in lists]
    wanted = reduce(DataFrame.unionByName, each).groupBy("symbol").agg(F.count("*").cast("int").alias("lists"))
    usable = records.lookup_outcomes(attempts).filter((F.col("status") == "OK") & (F.col("first_requested_at") < F.lit(before)))
    last_ok = usable.groupBy("symbol").agg(F.max("first_requested_at").alias("last_ok_at"))
    planned = wanted.join(last_ok, "symbol", "left").select("symbol", "lists", "last_ok_at")
    return dense_sequence(planned, [F.col("last_ok_at").asc_nulls_first(), F.col("symbol").asc()], "position")


def profile_lookup_plan(spark: SparkSession, base_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Plan the next lookup run over three exchanges and the index, as known ``before`` an instant.

    By default that is the end of the latest listing date.
    """
    rows = listings(spark, base_dir)
    if before is None:
        last = latest_value(rows, "file_date") or dt.date(1970, 1, 1)
        before = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    before = utc(before)
    lists = [*listed_symbols(rows, before), member_symbols(pages(spark, base_dir), before)]
    return plan_lookups(lists, fetches(spark, base_dir), before).select("position", "symbol", "lists", "last_ok_at")
