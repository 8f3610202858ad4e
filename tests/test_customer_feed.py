"""The customer change feed loaded in two runs. All customers are made up for the test."""

from __future__ import annotations

import datetime as dt

from layerkit.plans import customer_feed
from layerkit.workspace import new_run_dir

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DDL = "customer_id long, email string, first_name string, datetime_updated timestamp, snapshot_date date"


def test_feed_resumes_and_gives_the_latest_snapshot(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    rows = [(1, "a@x.example", "Ann", T, days[0]), (2, None, "Bo", T, days[0]), (None, "?", "?", T, days[0]),
            (1, "A@x.example", None, T, days[1]), (1, None, "Zoe", T, days[1]), (3, "c@x.example", "Cy", None, days[1]),
            (1, "A@x.example", None, T, days[2]), (2, None, "Bo", T, days[2])]
    state, first, everything = (new_run_dir(spark, "feed") for _ in range(3))
    spark.createDataFrame([r for r in rows if r[4] < days[2]], DDL).write.parquet(f"{first}/customer_snapshot.parquet")
    spark.createDataFrame(rows, DDL).write.parquet(f"{everything}/customer_snapshot.parquet")
    assert customer_feed.customer_change_feed(spark, first, state).count() == 5
    for _ in range(2):
        found = customer_feed.customer_change_feed(spark, everything, state).collect()
        assert {(r.snapshot_date.day, r.customer_id, r.change, r.email, r.first_name) for r in found} == {
            (1, 1, "INSERT", "a@x.example", "Ann"), (1, 2, "INSERT", None, "Bo"), (2, 1, "UPDATE", "A@x.example", None),
            (2, 2, "DELETE", None, "Bo"), (2, 3, "INSERT", "c@x.example", "Cy"), (3, 2, "INSERT", None, "Bo"),
            (3, 3, "DELETE", "c@x.example", "Cy")}
        assert len(found) == 7 and [r.changed_fields for r in found if r.changed_fields] == [["email", "first_name"]]
