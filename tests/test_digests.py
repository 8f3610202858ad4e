"""Comparing stored tables by digests, against a plain comparison of all rows."""

from __future__ import annotations

import random
from collections import Counter

from layerkit.operators import digests
from layerkit.plans import companies
from layerkit.workspace import new_run_dir


def _stored(spark, root, name, rows):
    digests.store_with_digests(spark.createDataFrame(rows, "k long, a string, b string"), ["k"], f"{root}/{name}", buckets=32)
    return f"{root}/{name}"


def test_differences_equal_a_full_comparison_and_skip_equal_buckets(spark):
    pick = random.Random(5)
    before = [(pick.choice([None, *range(300)]), pick.choice(["x", None]), pick.choice(["x", None])) for _ in range(600)]
    after = [*before[3:], before[10], (7, "new", None)]
    after[50] = (after[50][0], "changed", after[50][2])
    root = new_run_dir(spark, "digests")
    old, new = _stored(spark, root, "old", before), _stored(spark, root, "new", after)
    rows = digests.stored_differences(spark, old, new).collect()
    a, b = Counter(before), Counter(after)
    assert sorted(map(repr, map(tuple, rows))) == sorted(repr((*r, a[r], b[r])) for r in a | b if a[r] != b[r])
    assert 0 < len(digests.differing_buckets(spark, old, new)) <= 6
    assert digests.stored_differences(spark, old, old).count() == 0


def test_values_that_change_places_with_null_are_seen(spark):
    root = new_run_dir(spark, "digests")
    old, new = _stored(spark, root, "old", [(1, "x", None)]), _stored(spark, root, "new", [(1, None, "x")])
    assert digests.stored_differences(spark, old, new).count() == 2


def test_company_load_differences_equal_set_differences(spark, sf001):
    found = companies.company_load_differences(spark, sf001)
    before, after = companies.dimension(spark, sf001), companies.company_scd2_dated(spark, sf001)
    assert found.filter("copies_after > 0").count() == after.exceptAll(before).count() > 0
    assert found.filter("copies_before > 0").count() == before.exceptAll(after).count()
