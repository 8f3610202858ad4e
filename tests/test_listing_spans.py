"""Estimated distinct counts over spans of dates against exact ones. All listings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from layerkit.plans import listing_spans
from layerkit.workspace import new_run_dir

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 5, 9)]


def _listings(spark, days):
    """Symbols drawn anew each day; the last day of AMEX has none."""
    rows = []
    for day in days:
        pick = random.Random(day.day)
        rows += [("NYSE", day, f" S{pick.randrange(6000)}\t") for _ in range(3000)]
        rows += [("AMEX", day, s) for s in ((None, " ") if day == DAYS[-1] else ("A^B", "a^b", "A^B ", None))]
    root = new_run_dir(spark, "spans")
    spark.createDataFrame(rows, "exchange string, file_date date, symbol string").write.parquet(f"{root}/screener_rows.parquet")
    return root, rows


def _estimates(df):
    return {(r.exchange, r.first_date, r.last_date): r.symbols for r in df.collect()}


def test_every_span_is_close_and_new_dates_leave_earlier_spans(spark):
    state = new_run_dir(spark, "span-state")
    before = _estimates(listing_spans.listing_span_distincts(spark, _listings(spark, DAYS[:3])[0], state))
    root, rows = _listings(spark, DAYS)
    found = _estimates(listing_spans.listing_span_distincts(spark, root, state))
    exact = {(e, a, b): len({s.strip() for x, d, s in rows if x == e and a <= d <= b and s and s.strip()})
             for e in ("NYSE", "AMEX") for a in DAYS for b in DAYS if a <= b}
    assert found.keys() == exact.keys() and len(before) == 12
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    assert exact["AMEX", DAYS[-1], DAYS[-1]] == 0 and exact["AMEX", DAYS[0], DAYS[-1]] == 2
    assert before.items() <= found.items()
    assert _estimates(listing_spans.listing_span_distincts(spark, root, state)) == found
