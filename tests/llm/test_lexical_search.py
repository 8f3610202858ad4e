"""Ranked search against a plain reading of every text. All texts are built by the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from layerkit.llm import lexical_search
from layerkit.workspace import new_run_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, lang string, id string, terms string"
ITEMS = "item_id long, text string, score string"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k=10):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    n_docs, total = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, count in counts.items():
            m = 10 + 90 * sum(count.values()) * n_docs // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m)) for t in set(_terms(text))), doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return out


def _stored(spark, docs, items):
    root = new_run_dir(spark, "search")
    spark.createDataFrame([(*d, "en", "x", "y") for d in docs], DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(*i, "z") for i in items], ITEMS).write.parquet(f"{root}/benchmark.parquet")
    return root


def test_ranks_and_scores_match_a_plain_reading(spark):
    pick = random.Random(4)
    words = ["w%d" % i for i in range(200)] + ["Émile", "日本", "x_y", "don't", "A1"]

    def text(n):
        return " ".join(pick.choice(words[: pick.choice([5, 50, 205])]) for _ in range(n))

    docs = [(i, text(pick.choice([0, 1, 5, 40, 80]))) for i in range(700)]
    docs += [(i + 1000, docs[i][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "!?"), (2003, text(30_000))]
    items = [(i, text(pick.choice([1, 8, 30]))) for i in range(60)] + [(100, None), (101, "..."), (102, "unknown"), (103, "ÉMILE émile a1")]
    found = lexical_search.benchmark_documents(spark, _stored(spark, docs, [*items, items[0]])).collect()
    expected = _expected(docs, items)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_pruning_leaves_out_whole_groups(spark, monkeypatch):
    import numpy as np

    scored = []
    rank = lexical_search.ItemSearch._rank
    monkeypatch.setattr(lexical_search.ItemSearch, "_rank", lambda *a: (scored.append(a[2].size), rank(*a)))
    search = lexical_search.ItemSearch(np.eye(64) * 5, 2)
    terms = [np.array([i % 64]) for i in range(6400)]
    search.add(np.arange(6400), [np.array([1 + i // 64]) for i in range(6400)], terms)
    assert sum(scored) < 64 * 6400 / 8
    assert sorted(search.found()["score"]) == [495] * 64 + [500] * 64


def test_empty_tables(spark):
    assert lexical_search.benchmark_documents(spark, _stored(spark, [], [(1, "a")])).count() == 0
    assert lexical_search.benchmark_documents(spark, _stored(spark, [(1, "a")], [])).count() == 0
    assert lexical_search.benchmark_documents(spark, _stored(spark, [(None, "a"), (3, None)], [(1, "a"), (None, "a")])).count() == 0
