"""Company master records and the lookup plan, judged by hand. All companies, pages and payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from layerkit.plans import company_masters, lookup_plan

UTC = dt.timezone.utc
FETCH = ("fetch_id long, lookup_id long, symbol string, attempt int, requested_at timestamp, received_at timestamp, "
         "error string, payload string")


def _at(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def _attempts(spark, rows):
    """(symbol, time, payload) as lookups with one attempt each, numbered in order."""
    return spark.createDataFrame([(i, i, s, 1, t, t, None, json.dumps(p)) for i, (s, t, p) in enumerate(rows)], FETCH)


def test_master_records_take_each_value_from_the_best_source(spark):
    companies = spark.createDataFrame([
        (1, "NWT", "Northwind Traders", "Northwind Traders Inc", "+1 22", "northwind.example"),
        (2, "ORB", "Orbit", " Orbit Launch ", " ", None), (3, "ZZZ", None, None, None, None)],
        "company_key long, company_symbol string, company_shortname string, company_fullname string, phone string, website string")
    attempts = _attempts(spark, [
        ("A", _at(1), {"marketCap": 5, "longName": "NORTHWIND traders", "phone": " 1-22 "}),
        ("B", _at(2), {"marketCap": 5, "longName": "Northwind Traders", "phone": 122, "website": "\t"}),
        ("B", _at(2), {"marketCap": 5, "longName": "Northwind Traders Ltd", "website": None}),
        ("C", _at(3), {"longName": "Northwind Traders, no capitalisation"})])
    partners = spark.createDataFrame([
        (9, "Orbit", None, "orbit.example", "9"), (8, "Orbit", "Orbit Launch", None, "8"), (7, "Unknown", None, "x.example", "7")],
        "profile_id long, short_name string, long_name string, website string, phone string")
    found = company_masters.merge_masters(companies, attempts, partners).orderBy("company_key").collect()
    assert [tuple(r) for r in found] == [
        (1, "NWT", "Northwind Traders Ltd", "northwind.example", " 1-22 ", 3, 0),
        (2, "ORB", " Orbit Launch ", "orbit.example", "8", 0, 2),
        (3, "ZZZ", None, None, None, 0, 0)]


def test_lookup_plan_puts_unknown_and_stale_symbols_first(spark):
    def lists(*symbols):
        return spark.createDataFrame([(s,) for s in symbols], "symbol string")

    attempts = _attempts(spark, [("A", _at(1), {"marketCap": 1}), (" A ", _at(3), {"marketCap": 1}), ("A", _at(9), {"marketCap": 1}),
                                 ("B", _at(2), {"marketCap": 1}), ("b", _at(2), {"marketCap": 0}), ("C", _at(2), {"marketCap": 1})])
    plan = lookup_plan.plan_lookups([lists("A", "A", "B", None, ""), lists("A", "b"), lists("C", "É", "z")], attempts, _at(9))
    rows = plan.select("position", "symbol", "lists", "last_ok_at").orderBy("position").collect()
    assert [(r.position, r.symbol, r.lists, r.last_ok_at and r.last_ok_at.day) for r in rows] == [
        (1, "b", 1, None), (2, "z", 1, None), (3, "É", 1, None), (4, "B", 1, 2), (5, "C", 1, 2), (6, "A", 2, 3)]


def test_wanted_symbols_come_from_the_latest_lists_before_the_run(spark):
    def row(day, exchange, symbol, name="Example Common Stock"):
        return dt.date(2025, 3, day), exchange, symbol, name, "Software", "Technology", 5e9, "United States", 900_000, "$20.00"

    rows = spark.createDataFrame([
        row(1, "NYSE", "OLD"), row(2, "NYSE", " N "), row(2, "NYSE", "N^A"), row(2, "NYSE", None), row(3, "NYSE", "LATER"),
        row(1, "AMEX", "M^A"), row(2, "NASDAQ", " Q "), row(2, "NASDAQ", "W", "Example Warrant")], "file_date date, exchange string, symbol string, name string, industry string, sector string, market_cap double, "
                                "country string, volume long, last_sale string")
    nasdaq, nyse, amex = lookup_plan.listed_symbols(rows, _at(3))
    assert [[r.symbol for r in rows.collect()] for rows in (nasdaq, nyse, amex)] == [["Q"], ["N"], ["M^A"]]
    page = "<table><tr><th>Symbol</th></tr><tr><td> {} </td></tr></table>"
    pages = spark.createDataFrame([
        (1, "u", _at(1), page.format("X.A")), (2, "u", _at(1), page.format("B.B")), (3, "u", _at(2), page.format("")),
        (4, "u", _at(3), page.format("LATER"))], "page_id long, url string, fetched_at timestamp, html string")
    assert [r.symbol for r in lookup_plan.member_symbols(pages, _at(3)).collect()] == ["B-B"]
    assert lookup_plan.member_symbols(pages.limit(0), _at(3)).count() == 0
