"""Parsers of landed data checked against plain-Python readings of the same bytes."""

from __future__ import annotations

import csv
import io
import json
import os
import re
from collections import Counter

from layerkit.plans import country, currency


def test_country_files_parse_like_python_csv(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        files = spark.read.parquet(f"{base}/country_files.parquet").collect()
        want = Counter()
        for f in files:
            text = bytes(f.content).decode("iso-8859-1")
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader)
            for cells in reader:
                if not cells:
                    continue
                rec = dict(zip(header, cells))
                num = rec.get("iso_num") or ""
                want[(*(rec.get(c) or None for c in ("country", "country_common", "iso2", "iso3")),
                      int(num) if re.fullmatch(r"[+-]?[0-9]+", num) else None)] += 1
        got = Counter((r.country, r.country_common, r.iso2, r.iso3, r.iso_num)
                      for r in country.parse_country_files(spark.read.parquet(f"{base}/country_files.parquet"))
                      .collect())
        assert got == want


def test_currency_files_parse_like_python_json(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        want = Counter()
        for f in spark.read.parquet(f"{base}/currency_files.parquet").collect():
            try:
                doc = json.loads(f.body)
            except ValueError:
                continue
            if not isinstance(doc, dict):
                continue
            for code, inner in doc.items():
                inner = inner if isinstance(inner, dict) else {}
                want[(code, inner.get("name"), inner.get("code"))] += 1
        got = Counter((r.currency_code, r.name, r.code) for r in currency.bronze_currencies(spark, base).collect())
        assert got == want


class _FirstTable:
    """Brute-force reading of the first table with the standard-library HTML parser."""

    def __init__(self, text):
        from html.parser import HTMLParser

        self.rows, self._row, self._cell, self._depth, self._done = [], None, None, 0, False
        outer = self

        class P(HTMLParser):
            def handle_starttag(self, tag, attrs):
                if outer._done:
                    return
                if tag == "table":
                    outer._depth += 1
                elif outer._depth and tag == "tr":
                    outer._row = []
                elif outer._depth and tag in ("td", "th") and outer._row is not None:
                    outer._cell = []

            def handle_endtag(self, tag):
                if outer._done:
                    return
                if tag in ("td", "th") and outer._cell is not None:
                    outer._row.append(" ".join("".join(outer._cell).split()))
                    outer._cell = None
                elif tag == "tr" and outer._row is not None:
                    outer.rows.append(outer._row)
                    outer._row = None
                elif tag == "table" and outer._depth:
                    outer._done = True

            def handle_data(self, data):
                if outer._cell is not None:
                    outer._cell.append(data)

        p = P(convert_charrefs=True)
        p.feed(text)
