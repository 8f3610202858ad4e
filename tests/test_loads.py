"""Listing facts, derived dimensions, monthly profile loads and index weights. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from layerkit.operators.sinks import Lakehouse
from layerkit.plans import company_history, country, listing_facts, profile_months
from layerkit.plans.companies import DIM_COLUMNS
from layerkit.workspace import new_namespace, new_run_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 30, 23, 59, tzinfo=UTC)
FETCH = ("fetch_id long, lookup_id long, symbol string, attempt int, requested_at timestamp, received_at timestamp, "
         "error string, payload string")


def _lookups(spark, root, rows):
    """(symbol, time, payload) as lookups with one attempt each, stored as a table."""
    spark.createDataFrame([(i, i, s, 1, t, t, None, json.dumps(p)) for i, (s, t, p) in enumerate(rows)], FETCH) \
        .write.parquet(f"{root}/profile_fetches.parquet")


def test_listing_facts_by_hand_and_loaded_twice(spark):
    day = dt.date(2025, 5, 1)
    rows = spark.createDataFrame([
        (day, "NYSE", "\tABC ", "$1,234.50", float("nan"), "-1.5%", 5.0, 7), (day, "NYSE", "ABC", "$9", 1.0, "1%", 6.0, 7),
        (day, "NASDAQ", "ABC", "n/a", None, None, None, None), (day, "NYSE", "X^A", "$.5", 0.0, "0%", None, None),
        (day, "NYSE", None, "$1", 0.0, "0%", None, None), (day, "NYSE", " ", "$1", 0.0, "0%", None, None)],
        "file_date date, exchange string, symbol string, last_sale string, net_change double, pct_change string, "
        "market_cap double, volume long")
    # Version 3 is the latest one valid on the day; 4 has expired on it, 5 starts after it.
    dim = spark.createDataFrame([
        (1, "ABC", 2, dt.date(2020, 1, 1), None), (2, "ABC", 2, dt.date(2024, 1, 1), None), (3, "ABC", 2, dt.date(2024, 1, 1), None),
        (4, "ABC", 2, dt.date(2025, 1, 1), day), (5, "ABC", 2, dt.date(2025, 5, 2), None), (6, "abc", 1, day, None)],
        "company_key long, company_symbol string, exchange_key int, effective_date date, expiry_date date")
    lake = Lakehouse(spark, new_run_dir(spark, "facts"), new_namespace("t"))
    want = {(day, "NYSE", "ABC", 3, 9.0, 1.0, 1.0, 6.0, 7), (day, "NASDAQ", "ABC", None, None, None, None, None, None),
            (day, "NYSE", "X^A", None, 0.5, 0.0, 0.0, None, None)}
    for _ in range(2):
        table = listing_facts.load_listing_facts(rows, dim, lake)
        found = spark.table(table).select(*listing_facts.FACT_COLUMNS).collect()
        assert len(found) == 3 and {tuple(r) for r in found} == want
        assert spark.read.parquet(f"{lake.root}/rejects/fact_listing").count() == 2
        assert spark.read.parquet(f"{lake.root}/reports/fact_listing").count() == 2


def test_country_versions_ignore_gaps_nulls_and_letter_case(spark):
    def row(day, name, common, iso3, num):
        return name, common, "AA", iso3, num, dt.datetime(2025, 1, day, tzinfo=UTC)

    bronze = spark.createDataFrame([
        row(1, "Old", None, None, 4), row(1, None, "x", "AAA", 4), row(2, " OLD ", "old", "AAA", None), row(4, "old", None, None, None),
        row(5, "New", None, None, 12345), row(6, "new", "Old", " aaa", 12345)], country.BRONZE_DDL)
    found = country.country_versions(bronze).orderBy("ingested_time").select(
        "country", "country_common", "iso3", "iso_num", F.dayofmonth("ingested_time"), F.dayofmonth("EXPIRY_DATE"), "IS_CURRENT")
    assert list(map(tuple, found.collect())) == [
        ("Old", None, None, 4, 1, 2, False), (" OLD ", "old", "AAA", 4, 2, 5, False), ("New", "old", "AAA", 12345, 5, None, True)]


def _expected_versions(rows):
    """The dimension by walking through every lookup of each symbol in order."""
    out = {}
    for symbol in {s for s, _, _ in rows}:
        known, days = {}, {}
        for _, time, payload in sorted((r for r in rows if r[0] == symbol), key=lambda r: r[1]):
            known |= {k: v for k, v in payload.items() if v is not None}
            days[time.date()] = (known.get("longName"), known.get("phone"), known.get("industry"))
        state = name = replaced = None
        for day, new in days.items():
            if new != state:
                if name is not None and new[0] != name:
                    replaced = (name, day)
                state, name = new, new[0]
                out[symbol, day] = (*new[:2], *(replaced or (None, None)), new[2])
    return out


def test_company_versions_match_a_walk_through_all_lookups(spark):
    pick, root = random.Random(5), new_run_dir(spark, "companies")
    rows = []
    for i in range(600):
        payload = {"marketCap": 1, "longName": pick.choice(["A", "B", None]), "phone": pick.choice(["1", "2"]),
                   "industry": pick.choice(["Foods", "Tools"]), "firstTradeDateEpochUtc": pick.choice([86400, 86400.0])}
        for field in ("longName", "phone", "industry"):
            if pick.random() < 0.7:
                payload.pop(field)
        rows.append((pick.choice(["HOT"] * 8 + ["B", "C"]), T0 + dt.timedelta(hours=i), payload))
    _lookups(spark, root, rows)
    found = company_history.company_dimension_from_profiles(spark, root)
    assert found.columns == DIM_COLUMNS
    found = found.collect()
    expected = _expected_versions(rows)
    assert {(r.company_symbol, r.effective_date): (r.company_fullname, r.phone, r.previous_name, r.name_change_date)
            for r in found} == {k: v[:4] for k, v in expected.items()}
    assert len({r.company_key for r in found}) == len(found) == len(expected)
    texts = {(expected[r.company_symbol, r.effective_date][4], r.industry_key) for r in found}
    assert len({t for t, _ in texts}) == len({k for _, k in texts}) == len(texts)
    for symbol in ("HOT", "B", "C"):
        own = sorted((r for r in found if r.company_symbol == symbol), key=lambda r: r.effective_date)
        assert [r.expiry_date for r in own] == [r.effective_date for r in own[1:]] + [None]
        assert [r.is_current for r in own] == [False] * (len(own) - 1) + [True]
    assert {r.ipo_date for r in found} == {dt.date(1970, 1, 2)}


def test_monthly_table_grows_and_resumes(spark):
    root, state = new_run_dir(spark, "months"), new_run_dir(spark, "months-state")
    rows = [("A", T0, {"marketCap": 5, "lookup_id": "mine"}), ("A", T0, {"marketCap": 5, "month": None}),
            ("B", T0 + dt.timedelta(minutes=2), {"marketCap": 5}),
            ("B", T0 + dt.timedelta(days=2), {"marketCap": 5, "marketcap": "x", "a b": 1.50})]
    _lookups(spark, root, rows)
    want = {("marketCap", 1, 3, 3), ("marketCap", 2, 1, 1), ("marketcap", 1, 3, 0), ("marketcap", 2, 1, 1), ("a b", 1, 3, 0),
            ("a b", 2, 1, 1), ("lookup_id", 1, 3, 1), ("lookup_id", 2, 1, 0), ("month", 1, 3, 0), ("month", 2, 1, 0)}
    for _ in range(2):
        found = profile_months.profile_monthly_loads(spark, root, state)
        assert {(r.field, r.month.month, r.records, r.filled) for r in found.collect()} == want
    more = new_run_dir(spark, "months")
    _lookups(spark, more, [*rows, ("C", T0 + dt.timedelta(days=40), {"marketCap": 7, "new": [1.0]})])
    found = {(r.field, r.month.month): r.filled for r in profile_months.profile_monthly_loads(spark, more, state).collect()}
    assert (found["new", 3], found["new", 1], found["marketCap", 1]) == (1, 0, 3)
    table = profile_months.read_profiles(spark, state)
    assert table.filter("looked_up_symbol = 'C'").select(profile_months.field_catalogue(spark, state)["new"]).first()[0] == "[1.0]"
