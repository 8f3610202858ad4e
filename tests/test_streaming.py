"""Streaming jobs against their batch counterparts, with several micro-batches and a restart."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from layerkit.plans import country, profiles
from layerkit.streaming import jobs
from layerkit.workspace import new_run_dir


def _land_in_parts(df, folder, parts, order):
    """Write a table as several files in arrival order: one file per part."""
    from pyspark.sql import Window

    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _as_counter(df):
    out = Counter()
    for r in df.collect():
        out[tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r)] += 1
    return out


def test_profile_upserts_match_batch_result_across_restart(spark, sf001):
    root = new_run_dir(spark, "stream-test")
    src = f"{root}/landing"
    fetches = spark.read.parquet(f"{sf001}/profile_fetches.parquet")
    _land_in_parts(fetches.filter(F.col("received_at") < "2025-01-01"), src, 2, ["received_at", "fetch_id"])
    state = f"{root}/state"
    jobs.stream_profile_upserts(spark, src, state, max_files=1)
    _land_in_parts(fetches.filter(F.col("received_at") >= "2025-01-01"), src, 2, ["received_at", "fetch_id"])
    table = jobs.stream_profile_upserts(spark, src, state, max_files=1)
    got = spark.read.parquet(table).select("symbol", "lookup_id", "first_requested_at", "record")
    assert _as_counter(got) == _as_counter(profiles.latest_profile_per_symbol(spark, sf001))


def test_country_stream_loads_each_file_once(spark, sf001):
    root = new_run_dir(spark, "stream-test")
    src = f"{root}/landing"
    files = spark.read.parquet(f"{sf001}/country_files.parquet")
    _land_in_parts(files, src, 2, ["file_id"])
    state = f"{root}/state"
    jobs.stream_country_files(spark, src, state)
    bronze = jobs.stream_country_files(spark, src, state)
    got = jobs.read_country_bronze(spark, bronze)
    want = country.parse_country_files(files)
    assert _as_counter(got) == _as_counter(want)


def test_hourly_counts_do_not_depend_on_batching_or_file_order(spark, sf001):
    root = new_run_dir(spark, "stream-test")
    fetches = spark.read.parquet(f"{sf001}/profile_fetches.parquet")
    once = _as_counter(jobs.fetch_hourly_stream_counts(spark, sf001))
    for label, order in {"in-order": [F.col("received_at")], "reversed": [F.col("received_at").desc()], "mixed": [F.hash("received_at")]}.items():
        src = f"{root}/{label}"
        _land_in_parts(fetches, src, 3, order)
        counts = jobs.stream_hourly_counts(spark, src, f"{root}/state-{label}", max_files=1)
        assert _as_counter(jobs.latest_hourly_counts(spark, counts)) == once
    assert sum(r[1] + r[3] for r in once) == fetches.select("fetch_id").distinct().count()


def test_hourly_counts_leave_weeks_without_new_rows_alone(spark, sf001):
    root = new_run_dir(spark, "stream-test")
    fetches = spark.read.parquet(f"{sf001}/profile_fetches.parquet")
    fetches.filter("requested_at < '2025-01-01'").coalesce(1).write.parquet(f"{root}/landing")
    counts = jobs.stream_hourly_counts(spark, f"{root}/landing", f"{root}/state")
    fetches.filter("requested_at >= '2025-01-09'").coalesce(1).write.mode("append").parquet(f"{root}/landing")
    jobs.stream_hourly_counts(spark, f"{root}/landing", f"{root}/state")
    first, second = (spark.read.parquet(f"{counts}/batch={i}").agg(F.min("window_start"), F.max("window_start")).first() for i in (0, 1))
    assert first[1] < second[0]
