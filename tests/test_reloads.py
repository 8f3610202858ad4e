"""Loads that meet data of earlier sessions, wide files, raw JSON numbers and broken pages.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.operators import sinks
from layerkit.plans import country, customers, profiles
from layerkit.sources import csv_text, records
from layerkit.streaming import jobs
from layerkit.sources import tables
from layerkit.workspace import new_namespace, new_run_dir


def test_later_session_keeps_partitions_and_takes_new_columns(spark):
    root = new_run_dir(spark, "reload")
    first = sinks.Lakehouse(spark, root, new_namespace("t"))
    sinks.overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"),
                               first.table("bronze", "x"), first.path("bronze", "x"), "p")
    second = sinks.Lakehouse(spark, root, new_namespace("t"))
    sinks.overwrite_partitions(spark.createDataFrame([(3, "b", "new")], "v int, p string, extra string"),
                               second.table("bronze", "x"), second.path("bronze", "x"), "p")
    rows = spark.table(second.table("bronze", "x")).select("v", "extra", "p").collect()
    assert sorted(map(tuple, rows)) == [(1, None, "a"), (3, "new", "b")]


def test_replay_resumes_from_its_ledger(spark, sf001):
    root = new_run_dir(spark, "replay")
    once = profiles.profile_fetch_replay(spark, sf001, root).count()
    assert once > 0
    assert profiles.profile_fetch_replay(spark, sf001, root).count() == once


def test_csv_files_may_have_forty_columns(spark):
    names = [f"c{i}" for i in range(40)]
    content = (",".join(names) + "\r\n" + ",".join(str(i) for i in range(40)) + "\r\n").encode("latin-1")
    files = spark.createDataFrame([(bytearray(content),)], "content binary")
    assert csv_text.csv_rows(files, ["c0", "c39"]).select("c0", "c39").first() == ("0", "39")


def test_records_keep_numbers_as_written(spark):
    payload = '{"a": -0.0004, "b": 25000000.5, "c": "007", "d": null, "e": [1, {"z": 2, "y": 3}], "E": 1}'
    row = spark.createDataFrame([(payload,)], "p string").select(records.payload_record("p")).first()[0]
    assert row == {"a": "-0.0004", "b": "25000000.5", "c": "007", "d": None, "e": '[1,{"z":2,"y":3}]', "E": "1"}


def test_staged_source_keeps_rows_without_id(spark, odd):
    snap = customers.snapshot(spark, odd)
    staged = customers.stage_scd2_source(spark, odd)
    missing = F.col("customer_id").isNull()
    assert staged.where(missing).count() == snap.where(missing).count() > 0


def test_csv_export_keeps_spaces(spark):
    df = spark.createDataFrame([(" cht", "x ")], "a string, b string")
    path = new_run_dir(spark, "csv")
    sinks.land_csv(df, path)
    assert sinks.read_landed_csv(spark, path, df.schema).first() == (" cht", "x ")


def test_landing_object_without_a_column_stops_the_load(spark):
    root = new_run_dir(spark, "landing")
    lake = sinks.Lakehouse(spark, root, new_namespace("t"))
    table, path = lake.table("bronze", "x"), lake.path("bronze", "x")
    time = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([("a", "b", time)], "iso2 string, iso3 string, ingested_time timestamp")
    sinks.create_table_as(rows, table, path, "ingested_time")
    rows.write.parquet(f"{root}/landing/batch=1")
    rows.drop("iso3").write.parquet(f"{root}/landing/batch=2")
    with pytest.raises(ValueError):
        country.load_landing(spark, country.landing_objects(spark, f"{root}/landing"), f"{root}/landing", table, path)
    assert spark.table(table).count() == 1


def test_loading_more_landing_objects_takes_no_more_jobs(spark):
    def jobs_for(n):
        root = new_run_dir(spark, "landing")
        lake = sinks.Lakehouse(spark, root, new_namespace("t"))
        table, path = lake.table("bronze", "x"), lake.path("bronze", "x")
        rows = spark.createDataFrame([("a", dt.datetime(2025, 1, 1 + i)) for i in range(n)], "iso2 string, ingested_time timestamp")
        sinks.create_table_as(rows.limit(1), table, path, "ingested_time")
        country.land_objects(rows, f"{root}/landing")
        objects = country.landing_objects(spark, f"{root}/landing")
        spark.sparkContext.setJobGroup(root, "load")
        country.load_landing(spark, objects, f"{root}/landing", table, path)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(objects) == spark.table(table).count() == n
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))

    assert 0 < jobs_for(30) <= jobs_for(12)


def test_stored_columns_are_required_of_every_file(spark, monkeypatch):
    root = new_run_dir(spark, "stored")
    rows = spark.createDataFrame([("a", 1)], "x string, y long")
    rows.write.parquet(f"{root}/1")
    rows.write.parquet(f"{root}/2")
    tables.require_stored_columns(spark, [f"{root}/1", f"{root}/2"], ["x", "y"])
    rows.drop("y").write.mode("append").parquet(f"{root}/2")
    for size in (tables.SMALL_FILE_BYTES, 0):
        monkeypatch.setattr(tables, "SMALL_FILE_BYTES", size)
        with pytest.raises(ValueError, match="missing required columns: y in .*/2"):
            tables.require_stored_columns(spark, [f"{root}/1", f"{root}/2"], ["x", "y"])


def test_hourly_counts_ignore_copies_and_judge_each_row_by_its_times(spark):
    hour = dt.datetime(2025, 1, 1, 5)
    rows = [(1, hour, False, False), (1, hour, False, False), (2, hour, False, True), (3, hour, True, True)]
    df = spark.createDataFrame(rows, jobs.HOURLY_DDL)
    assert jobs.hourly_counts(df).collect() == [(hour, 2, 1, 1)]
