"""Type-2 history merges: the worked example and the edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layerkit.operators import history

DIM = ("customer_id bigint, email string, first_name string, datetime_updated timestamp, "
       "valid_from timestamp, valid_to timestamp, is_current boolean, is_active boolean")
SRC = "customer_id bigint, email string, first_name string, datetime_updated timestamp"


def ts(s):
    return dt.datetime.fromisoformat(s)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_worked_example(spark):
    src = spark.createDataFrame([
        (1, "new_email1@test.com", "Alice", ts("2024-02-01 10:00:00")),
        (2, "bob@test.com", "Bob", ts("2024-01-05 12:00:00")),
        (4, "david@test.com", "David", ts("2024-02-10 09:00:00")),
    ], SRC)
    dim = spark.createDataFrame([
        (1, "old_email1@test.com", "Alice", ts("2024-01-01 10:00:00"), ts("2024-01-01 10:00:00"), None, True, True),
        (2, "bob@test.com", "Bob", ts("2024-01-05 12:00:00"), ts("2024-01-05 12:00:00"), None, True, True),
        (3, "charlie@test.com", "Charlie", ts("2024-01-07 15:00:00"), ts("2024-01-07 15:00:00"), None, True, True),
    ], DIM)
    out = history.scd2_merge(dim, src)
    assert rows(out.select("customer_id", "email", "valid_from", "valid_to", "is_current", "is_active")) == [
        (1, "new_email1@test.com", ts("2024-02-01 10:00:00"), None, True, True),
        (1, "old_email1@test.com", ts("2024-01-01 10:00:00"), ts("2024-02-01 10:00:00"), False, True),
        (2, "bob@test.com", ts("2024-01-05 12:00:00"), None, True, True),
        (3, "charlie@test.com", ts("2024-01-07 15:00:00"), None, True, False),
        (4, "david@test.com", ts("2024-02-10 09:00:00"), None, True, True),
    ]
    # Replaying the same snapshot changes nothing.
    assert rows(history.scd2_merge(out, src)) == rows(out)


def test_equal_older_and_null_times_change_nothing(spark):
    dim = spark.createDataFrame([
        (1, "a", "A", ts("2024-01-02 00:00:00"), ts("2024-01-02 00:00:00"), None, True, True),
        (2, "b", "B", ts("2024-01-02 00:00:00"), ts("2024-01-02 00:00:00"), None, True, True),
        (3, "c", "C", ts("2024-01-02 00:00:00"), ts("2024-01-02 00:00:00"), None, True, True),
    ], DIM)
    src = spark.createDataFrame([
        (1, "other", "A", ts("2024-01-02 00:00:00")),
        (2, "other", "B", ts("2024-01-01 00:00:00")),
        (3, "other", "C", None),
    ], SRC)
    assert rows(history.scd2_merge(dim, src)) == rows(dim)


def test_closed_only_keys_gain_nothing_and_returning_keys_stay_inactive(spark):
    dim = spark.createDataFrame([
        (5, "e", "E", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"), False, True),
        (6, "f", "F", ts("2024-01-05 00:00:00"), ts("2024-01-05 00:00:00"), None, True, False),
    ], DIM)
    src = spark.createDataFrame([(5, "e2", "E", ts("2024-03-01 00:00:00")),
                                 (6, "f", "F", ts("2024-01-05 00:00:00"))], SRC)
    out = history.scd2_merge(dim, src)
    assert rows(out) == rows(dim)


def test_returning_key_with_newer_time_gains_active_version(spark):
    dim = spark.createDataFrame([
        (6, "f", "F", ts("2024-01-05 00:00:00"), ts("2024-01-05 00:00:00"), None, True, False),
    ], DIM)
    src = spark.createDataFrame([(6, "f2", "F", ts("2024-02-05 00:00:00"))], SRC)
    out = rows(history.scd2_merge(dim, src).select("email", "valid_to", "is_current", "is_active"))
    assert out == [("f", ts("2024-02-05 00:00:00"), False, False), ("f2", None, True, True)]


def test_repeated_source_key_keeps_latest(spark):
    src = spark.createDataFrame([
        (7, "x@a", "X", ts("2024-01-01 00:00:00")),
        (7, "y@a", "X", ts("2024-01-03 00:00:00")),
        (7, "z@a", "X", None),
        (None, "n@a", "N", ts("2024-01-03 00:00:00")),
    ], SRC)
    latest = history.latest_customer_rows(src)
    assert rows(latest) == [(7, "y@a", "X", ts("2024-01-03 00:00:00"))]


def test_one_current_row_per_key_and_no_overlap_after_merges(spark, sf001):
    from layerkit.plans import customers

    out = customers.customer_history_rebuild(spark, sf001)
    dim = spark.read.parquet(f"{sf001}/dim_customer.parquet")
    assert out.count() >= dim.count()
    issues = history.integrity_issues(out).filter(F.col("issue").isin("MANY_CURRENT", "OVERLAP"))
    before = history.integrity_issues(dim).filter(F.col("issue").isin("MANY_CURRENT", "OVERLAP"))
    assert issues.join(before, ["customer_id", "issue"], "left_anti").count() == 0


def test_dated_merge_matches_whole_key_tuples(spark):
    ddl = "company_key bigint, company_symbol string, exchange_key int, created_at timestamp, " \
          "updated_at timestamp, is_current boolean, effective_date date, expiry_date date"
    dim = spark.createDataFrame([
        (1, "A", 1, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), True, dt.date(2024, 1, 1), None),
        (2, "A", 2, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), True, dt.date(2024, 1, 1), None),
        (3, "B", 1, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), True, dt.date(2024, 1, 1), None),
        (4, "B", 2, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), True, dt.date(2024, 1, 1), None),
    ], ddl)
    src = spark.createDataFrame([("A", 1, ts("2024-02-01 00:00:00")), ("B", 2, ts("2024-02-01 00:00:00")),
                                 ("C", 1, ts("2024-02-01 00:00:00"))],
                                "company_symbol string, exchange_key int, created_at timestamp")
    out = history.scd2_dated(dim, src, ["company_symbol", "exchange_key"], dt.date(2026, 1, 1), tie=())
    closed = {(r.company_symbol, r.exchange_key) for r in out.filter(~F.col("is_current")).collect()}
    assert closed == {("A", 1), ("B", 2)}
    current = out.filter(F.col("is_current"))
    assert current.count() == 5
    assert out.select("company_key").distinct().count() == out.count()
