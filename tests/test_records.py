"""Payload records and lookup outcomes against results written by hand. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.operators import sinks
from layerkit.plans import country, profiles
from layerkit.sources import records
from layerkit.workspace import new_namespace, new_run_dir

FETCH = ("fetch_id long, lookup_id long, symbol string, attempt int, requested_at timestamp, received_at timestamp, "
         "error string, payload string")
T0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def _fetches(spark, rows):
    """(lookup, attempt, seconds after T0, error, payload) as lookup attempts of one symbol."""
    return spark.createDataFrame([
        (i, lookup, " AAA", attempt, T0 + dt.timedelta(seconds=s), T0, error, payload)
        for i, (lookup, attempt, s, error, payload) in enumerate(rows)], FETCH)


def _table(df, name, root):
    df.write.parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("payload,plain,scrubbed", [
    ('{"a": 19.0, "b": -0.0004, "c": 25000000.5, "E": 1e5, "e": 1}',
     {"a": "19.0", "b": "-0.0004", "c": "25000000.5", "E": "1e5", "e": "1"}, None),
    ('{"a": [ 1.50, {"z": -0.0004, "y": "2 \\" 3"} ], "t": true, "n": null}',
     {"a": '[1.50,{"z":-0.0004,"y":"2 \\" 3"}]', "t": "true", "n": None}, None),
    ('{"a": "007", "b": "x: 5, [6]", "c": "\\u00e9 \\\\", "": ""}', {"a": "007", "b": "x: 5, [6]", "c": "é \\", "": ""}, None),
    ('{"a": "Infinity", "b": "-inf", "c": 1e999, "d": "INF", "e": "1e999"}',
     {"a": "Infinity", "b": "-inf", "c": "1e999", "d": "INF", "e": "1e999"},
     {"a": None, "b": None, "c": None, "d": "INF", "e": "1e999"}),
    ('{"a": 1, "a": 2}', {"a": "2"}, None),
    ("{}", {}, None), ("[]", None, None), ("5", None, None), ('{"a": 1', None, None), ('{"a": 1} x', None, None), (None, None, None),
])
def test_record_values(spark, payload, plain, scrubbed):
    row = spark.createDataFrame([(payload,)], "p string").select(
        records.payload_record("p"), records.payload_record("p", scrub=True)).first()
    assert row[0] == plain
    assert row[1] == (scrubbed or plain)


@pytest.mark.parametrize("payload,status", [
    (None, "NO_DATA"), ("null", "NO_DATA"), ("{}", "NO_DATA"), (" { } ", "NO_DATA"), ("[]", "NO_DATA"), ('""', "NO_DATA"),
    ("0", "NO_DATA"), ("0.0", "NO_DATA"), ("false", "NO_DATA"),
    ("5", "ERROR"), ("true", "ERROR"), ("[1]", "ERROR"), ('[{"marketCap": 5}]', "ERROR"), ('"text"', "ERROR"),
    ('{"marketCap": 5', "ERROR"), ("<html>", "ERROR"),
    ('{"a": 1}', "FILTERED"), ('{"marketCap": null}', "FILTERED"), ('{"marketCap": 0}', "FILTERED"),
    ('{"marketCap": -0.0}', "FILTERED"), ('{"marketcap": 5}', "FILTERED"),
    ('{"marketCap": -5}', "OK"), ('{"marketCap": "007"}', "OK"), ('{"marketCap": "Infinity"}', "OK"), ('{"marketCap": "0"}', "OK"),
])
def test_status_of_every_kind_of_payload(spark, payload, status):
    rows = _fetches(spark, [(1, 1, 0, "timeout", None), (1, 2, 1, None, payload), (1, 2, 1, None, payload)])
    found = records.lookup_outcomes(rows, keep=["payload"]).first()
    assert (found.status, found.symbol, found.attempts, found.payload) == (status, "AAA", 2, payload)
    failed = _fetches(spark, [(1, 1, 0, None, payload), (1, 2, 1, "timeout", None)])
    assert records.lookup_outcomes(failed).first().status == "ERROR"


def test_wide_table_keeps_every_field(spark):
    root = new_run_dir(spark, "wide")
    payload = ('{"marketCap": 5, "marketcap": "x", "lookup_id": "mine", "first_requested_at": "then", "zip": "01234", '
               '"a b": 1e999, "pe": "inf"}')
    _table(_fetches(spark, [(7, 1, 0, None, payload)]), "profile_fetches", root)
    row = profiles.profile_wide_table(spark, root).first().asDict()
    assert row.pop("first_requested_at") is not None
    assert row == {"lookup_id": 7, "lookup_id_2": "mine", "first_requested_at_2": "then", "marketCap": 5.0, "marketcap_2": "x",
                   "zip": "01234", "a_b": None, "pe": None, "symbol": "AAA"}


def test_only_consecutive_attempts_can_be_early(spark):
    root = new_run_dir(spark, "backoff")
    _table(_fetches(spark, [(1, 1, 0, "e", None), (1, 3, 0, None, "{}"), (2, 1, 0, "e", None), (2, 2, 0, "e", None),
                            (3, 1, 0, "e", None), (3, 2, 1, "e", None), (3, 3, 3, None, "{}")]), "profile_fetches", root)
    assert sorted(map(tuple, profiles.lookup_backoff_audit(spark, root).collect())) == [(1, "GAP"), (2, "EARLY")]


def test_changed_fields_between_usable_records(spark):
    root = new_run_dir(spark, "changes")
    _table(_fetches(spark, [
        (1, 1, 0, None, '{"marketCap": 5, "a": null, "symbol": "X"}'), (2, 1, 9, None, '{"marketCap": 5.0, "b": "1"}'),
        (3, 1, 99, "timeout", None), (4, 1, 200, None, '{"marketCap": 5.0, "b": "1", "symbol": "Y"}'),
        (5, 1, 200_000, None, '{"marketCap": 5.0}')]), "profile_fetches", root)
    assert sorted(map(tuple, profiles.profile_change_detect(spark, root).collect())) == [
        ("AAA", 2, 1, ["b", "marketCap"]), ("AAA", 5, 4, ["b"])]


def test_all_bad_country_files_are_listed(spark):
    root = new_run_dir(spark, "rejects")
    files = spark.createDataFrame([(i, f"f{i}.csv", T0, bytearray(b"country,iso2\r\nA,AA\r\n")) for i in range(30)],
                                  "file_id long, file_name string, landed_at timestamp, content binary")
    with pytest.raises(ValueError, match="30 landed country files"):
        country.load_country_files(spark, files, sinks.Lakehouse(spark, root, new_namespace("t")))
    assert spark.read.parquet(f"{root}/rejects/*").count() == 30


def test_batch_without_any_country_still_counts_as_a_batch(spark):
    root = new_run_dir(spark, "drift")
    rows = [("A", None, "AA", None, None, T0), ("B", None, None, None, None, T0 + dt.timedelta(days=1)),
            ("C", None, "AA", None, None, T0 + dt.timedelta(days=2)), ("D", None, "AA", None, None, T0 + dt.timedelta(days=3))]
    _table(spark.createDataFrame(rows, country.BRONZE_DDL), "country_bronze", root)
    found = country.country_batch_drift(spark, root).select("iso2", F.date_format("ingested_time", "d").alias("day")).collect()
    assert list(map(tuple, found)) == [("AA", "4")]


def test_landing_returns_only_the_dates_just_written(spark):
    root = new_run_dir(spark, "landing")
    day = spark.createDataFrame([(1, T0)], "v int, ingested_time timestamp")
    next_day = spark.createDataFrame([(2, T0 + dt.timedelta(days=1))], "v int, ingested_time timestamp")
    assert [r.v for r in sinks.land_by_date(day, root).collect()] == [1]
    assert [r.v for r in sinks.land_by_date(next_day, root).collect()] == [2]
    assert sinks.land_by_date(day.limit(0), root).count() == 0
