"""Numbering, skew-safe ordered operators, screening rules and write modes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from layerkit.functions.keys import padded_code, record_hash
from layerkit.functions.text import strip_ws
from layerkit.operators import cleaning, numbering, sinks
from layerkit.workspace import new_run_dir


def test_dense_sequence_is_gapless_whatever_the_partitioning(spark):
    rows = [(random.Random(i).choice(["a", "b", None]), i % 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "s string, g int, i int")
    order = [F.col("s").asc_nulls_last(), F.col("g").asc(), F.col("i").asc()]
    want = [r.i for r in df.orderBy(*order).collect()]
    for parts in (1, 3, 8):
        got = numbering.dense_sequence(df.repartition(parts), order, "n", partitions=parts)
        seq = sorted((r.n, r.i) for r in got.collect())
        assert [n for n, _ in seq] == list(range(1, 501))
        assert [i for _, i in seq] == want


def test_unique_ids_are_unique_and_bounded(spark):
    df = spark.range(1000).withColumnRenamed("id", "n").repartition(7)
    out = numbering.unique_ids(df, "ID", 1000)
    assert out.select("ID").distinct().count() == 1000
    assert out.agg(F.min("ID")).first()[0] >= 1000


def _t(day, sec=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, seconds=sec)


def test_screening_rules_on_odd_rows(spark):
    rows = [
        ("AAA", "Plain Inc", "Tech", "Software", 60e6, 20000),
        ("BBB", "Brightspring Health", "Tech", "Software", 60e6, 20000),
        ("CCC", None, "Tech", "Software", 60e6, 20000),
        ("DDD", "Plain", "Tech", "Software", float("nan"), 20000),
        ("EEE", "Plain", "Tech", "Software", 50e6, 20000),
        ("FFF", "Plain", "Tech", "Software", 60e6, 10000),
        ("G^H", "Plain", "Tech", "Software", 60e6, 20000),
        (None, "Plain", "Tech", "Software", 60e6, 20000),
        ("III", "Plain", "Tech", "Blank Checks", 60e6, 20000),
        ("JJJ", "Plain", None, "Software", 60e6, 20000),
        (" \tKKK ", "Plain", "Tech", "Software", 60e6, None),
        (" \tLLL\t", "Units Trust", "Tech", "Software", 60e6, 20000),
        (" MMM\t", "Plain", "Tech", "Software", 60e6, 20001),
    ]
    df = spark.createDataFrame(rows, "symbol string, name string, sector string, industry string, "
                                     "market_cap double, volume bigint")
    kept = [r.symbol for r in cleaning.screen_listings(df, ()).collect()]
    assert sorted(kept) == ["AAA", "CCC", "MMM"]
    first = [r[0] for r in df.select(cleaning.first_failed_rule()).collect()]
    assert first == [0, 3, 0, 5, 5, 7, 2, 1, 4, 6, 7, 3, 0]


def test_trim_removes_tabs_and_line_breaks(spark):
    df = spark.createDataFrame([(" \t\r\nAB C\x0b\x0c ",), (None,), ("  ",)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["AB C", None, ""]


def test_padded_code_never_truncates(spark):
    df = spark.createDataFrame([(4,), (840,), (12345,), (None,)], "n bigint")
    assert [r[0] for r in df.select(padded_code("n")).collect()] == ["0004", "0840", "12345", None]


def test_record_hash_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), (None, None, None)], "x string, y string, z string")
    h = [r[0] for r in df.select(record_hash("x", "y", "z")).collect()]
    assert h[0] == h[1]
    assert h[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "a int, B int")
    assert cleaning.require_columns(df, "a") is df
    try:
        cleaning.require_columns(df, ["a", "b", "c"])
    except ValueError as e:
        assert "b" in str(e) and "c" in str(e)
    else:
        raise AssertionError("expected ValueError")


def test_write_modes_differ_on_rerun(spark):
    root = new_run_dir(spark, "write-modes-test")
    df = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "p int, v string")
    later = spark.createDataFrame([(2, "w")], "p int, v string")
    ns = f"t_{abs(hash(root)) % 10**8}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{root}/db'")
    sinks.append_table(df, f"{ns}.app", f"{root}/app", "p")
    sinks.append_table(df, f"{ns}.app", f"{root}/app", "p")
    assert spark.table(f"{ns}.app").count() == 6
    sinks.overwrite_partitions(df, f"{ns}.dyn", f"{root}/dyn", "p")
    sinks.overwrite_partitions(later, f"{ns}.dyn", f"{root}/dyn", "p")
    assert sorted(tuple(r) for r in spark.table(f"{ns}.dyn").select("v", "p").collect()) == [("w", 2), ("x", 1)]
    sinks.create_table_as(df, f"{ns}.rep", f"{root}/rep", "p")
    sinks.replace_table(later.drop("v").withColumn("q", F.lit(1)), f"{ns}.rep", f"{root}/rep", "p")
    assert sorted(tuple(r) for r in spark.table(f"{ns}.rep").select("q", "p").collect()) == [(1, 2)]
