"""Matching profiles to companies whose symbols differ or are missing. All companies are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerkit.plans import companies

ROW = "id bigint, symbol string, full string, short string, phone string, website string"


def _matches(spark, known, profiles):
    def identified(rows):
        df = spark.createDataFrame(rows, ROW)
        return df.select("id", "symbol", *companies.identity_columns(
            [F.col("full"), F.col("short")], F.col("phone"), F.col("website")))

    held = identified(known).withColumnsRenamed({"id": "company_key", "symbol": "company_symbol"})
    found = companies.match_companies(identified(profiles), held).collect()
    return {r.id: (r.company_key, r.score, r.matched_on) for r in found}


def test_names_match_without_legal_forms_and_with_all_letters(spark):
    known = [(1, "AAA", "Café Zürich Incorporated", "Café Zürich", None, None),
             (2, "BBB", "東京 Foods Ltd.", None, None, None),
             (3, "CCC", "Caf Zrich Inc", None, "", "")]
    profiles = [(10, None, "CAFÉ ZÜRICH, Inc.", None, None, None), (11, "XX", None, "東京 Foods", "", None),
                (12, "AAA", "Unknown", None, None, None), (13, "AAA", None, None, None, None)]
    assert _matches(spark, known, profiles) == {10: (1, 1.0, ["name"]), 11: (2, 1.0, ["name"])}


def test_a_value_shared_by_ten_companies_still_counts(spark):
    known = [(i, f"S{i}", f"Firm {i}", None, f"+1 {i}", "https://www.group.example/about") for i in range(1, 11)]
    profiles = [(20, None, "Firm 7 Corp.", None, None, "http://group.example"),
                (21, None, None, None, "(1) 4", "GROUP.example"), (22, None, None, None, None, "group.example")]
    assert _matches(spark, known, profiles) == {
        20: (7, 4.0, ["name", "website"]), 21: (4, 5.0, ["phone", "website"]), 22: (1, 0.3, ["website"])}
