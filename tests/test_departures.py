"""Jobs that end versions of departed customers and enforce declared text lengths."""

from __future__ import annotations

import datetime as dt

from layerkit.plans import currency, customers


def test_departed_customers_end_and_all_others_stay_as_merged(spark, odd):
    merged = customers.customer_scd2_merge(spark, odd).collect()
    closed = customers.customer_departures_close(spark, odd, closing_time=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    day = customers.defaults.latest_value(spark.read.parquet(f"{odd}/customer_snapshot.parquet"), "snapshot_date")
    present = {r.customer_id for r in customers.snapshot(spark, odd, day).collect()} - {None}
    end = spark.sql("SELECT timestamp'2026-03-01 00:00:00 UTC'").first()[0]
    want = [r if r.customer_id in present or r.valid_to else (*r[:5], end, *r[6:]) for r in merged]
    assert sorted(map(repr, map(tuple, closed.collect()))) == sorted(map(repr, map(tuple, want)))
    assert any(r.customer_id not in present and r.valid_to is None for r in merged)


def test_currencies_with_a_long_name_are_set_aside_whole(spark, odd):
    rows = currency.currency_dimension_declared_load(spark, odd).collect()
    long = {r.CURRENCY_ISO_CODE for r in rows
            if len(r.CURRENCY_KEY or "") > 10 or len(r.CURRENCY_NAME or "") > 30 or len(r.CURRENCY_ISO_CODE or "") > 10}
    assert all(r.stored == (r.CURRENCY_ISO_CODE not in long) for r in rows)
    loaded = currency.currency_dimension_load(spark, odd).collect()
    assert sorted(repr(tuple(r)) for r in loaded) == sorted(repr(tuple(r)[:-1]) for r in rows)
