"""Similar texts against brute force, and partner records against labelled companies. All names are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from layerkit.operators.similarity import candidate_pairs, similar_texts
from layerkit.plans import partners
from layerkit.plans.companies import identity_columns


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(pick, text, edits):
    for _ in range(edits):
        at = pick.randrange(len(text))
        text = pick.choice([text[:at] + text[at + 1 :], text[:at] + "é" + text[at:], text[:at] + "b" + text[at + 1 :]]) or "a"
    return text


def test_similar_texts_match_brute_force(spark):
    pick = random.Random(3)
    lefts = ["".join(pick.choice("abc") for _ in range(pick.randint(1, 45))) for _ in range(150)] + ["", "aaaaaaaaaaaaaaaaaaaaaaa"]
    rights = [_edited(pick, t, pick.randint(0, 5)) for t in lefts if t for _ in range(2)] + ["", "aaaaaaaaaaaaaaaaaaaaa"]
    found = similar_texts(*[spark.createDataFrame([(t,) for t in [*side, None]], "text string") for side in (lefts, rights)])
    expected = {(a, b, d) for a in lefts for b in rights if a and b and (d := _distance(a, b)) * 10 <= max(len(a), len(b))}
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_word_that_all_texts_share_makes_no_candidates(spark):
    pick = random.Random(4)
    names = ["".join(pick.choice("abdegiklmnorsuvz") for _ in range(8)) + "therapeutics" for _ in range(400)]
    lefts, rights = (spark.createDataFrame([(t,) for t in side], "text string") for side in (names[:200], names[200:]))
    assert candidate_pairs(lefts, rights).count() < 400
    assert candidate_pairs(lefts, lefts).distinct().count() >= 200


ROW = "id long, short string, full string, phone string, website string"


def _identified(spark, rows, key):
    return spark.createDataFrame(rows, ROW).select(F.col("id").alias(key), *identity_columns(
        [F.col("short"), F.col("full")], F.col("phone"), F.col("website")))


def test_links_to_labelled_companies(spark):
    companies = [(1, "Northwind Traders", "Northwind Traders Incorporated", "+1 22", "https://northwind.example"),
                 (2, "Northwind Traders", "Northwind Traders Ltd", "+1 33", None), (3, "Café Lumière", None, None, None),
                 (4, "Orbit", "Orbit Launch Systems", None, "orbit.example"), (5, "Orbita", None, None, "other.example")]
    records = [(10, "NORTHWIND-TRADERS", None, "(1) 33", None), (11, None, "Nortwind Traders, Inc.", None, "http://www.northwind.example/x"),
               (12, "Cafe Lumiere", None, None, None), (13, "Orbit", None, None, "elsewhere.example"),
               (14, None, "Orbit Lounch Sistems", None, None), (15, None, None, "+1 22", "northwind.example"), (16, "", "", "", ""),
               (17, "Café Lumiére", None, None, None)]
    found = partners.link_companies(_identified(spark, records, "profile_id"), _identified(spark, companies, "company_key"))
    assert {r.profile_id: (r.company_key, r.distance) for r in found.collect()} == {
        10: (2, 0), 11: (1, 1), 12: (None, None), 13: (None, None), 14: (None, None), 15: (None, None), 16: (None, None), 17: (3, 1)}
