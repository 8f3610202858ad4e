"""Groups of similar texts against brute force, for both ways of comparing sets. All texts are built by the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from layerkit.llm import jaccard_join, near_duplicates
from layerkit.llm.set_groups import Cell
from layerkit.workspace import new_run_dir

DOCS = "doc_id long, text string, lang string, id string, digest string, cluster string"


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width, percent):
    """(id, set size, least reachable id) by comparing all pairs."""
    sets, root = [_shingles(t, width) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(s), least[find(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def _texts():
    """Chains of edited copies, so that some pairs are linked only through others, and odd texts."""
    pick, texts = random.Random(7), []
    for family in range(8):
        words = [pick.choice("abcdefgh") + str(pick.randrange(200)) for _ in range(pick.choice([30, 60, 120]))]
        for _ in range(25):
            texts.append(" ".join(words))
            for _ in range(pick.choice([0, 0, 1, 1, 2])):
                words[pick.randrange(len(words))] = "edit" + str(pick.randrange(99))
    texts += texts[:40] + [None, "", " \n", "One two", "one  TWO", "one two three four", "É é", " ".join(f"w{i}" for i in range(20_000))]
    pick.shuffle(texts)
    return [(i + 5, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1 << 21, 400], ids=["one cell a cluster", "clusters in many cells"])
@pytest.mark.parametrize("job,percent", [(near_duplicates.near_duplicates, 80), (jaccard_join.jaccard_groups, 85)],
                         ids=["registers", "signature trees"])
def test_groups_match_brute_force(spark, job, percent, block):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "en", "x", "y", "z") for r in rows], DOCS).repartition(4)
    found = job(docs, width=4, percent=percent, block=block).collect()
    expected = _expected(rows, 4, percent)
    assert len({e[2] for e in expected}) < len(rows) - 100
    assert sorted((r.id, r.n_shingles, r.component_id) for r in found) == expected


def test_signature_trees_find_every_similar_pair():
    pick = np.random.default_rng(3)
    base = [pick.integers(0, 1 << 62, n, dtype=np.uint64) for n in (3, 40, 40, 900, 9000)]
    sets = [np.unique(np.concatenate((b[: len(b) - cut], pick.integers(0, 1 << 62, cut, dtype=np.uint64))))
            for b in base for cut in pick.integers(0, 1 + len(b) // 5, 25)]
    everything = np.arange(len(sets))

    def similar_pairs():
        return {(i, j) for i in everything for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}

    class AllPairs(Cell):
        def link_if_similar(self, a, b):
            self.links.append((max(a, b), min(a, b)))

    cell = AllPairs(sets, everything, everything, everything.copy(), 85)
    jaccard_join.link_by_signatures(cell)
    assert similar_pairs() <= set(cell.links) and len(cell.links) < len(sets) ** 2 / 8
    halves = AllPairs(sets, everything[::2], everything[1::2], everything.copy(), 85)
    jaccard_join.link_by_signatures(halves)
    assert {p for p in similar_pairs() if (p[0] + p[1]) % 2} <= set(halves.links)


def test_registered_queries_return_their_columns(spark):
    root = new_run_dir(spark, "groups")
    rows = [(3, "a b c d e"), (2, "A b  c d e"), (9, None), (4, "x")]
    spark.createDataFrame([(*r, "en", "x", "y", "z") for r in rows], DOCS).write.parquet(f"{root}/documents.parquet")
    assert sorted(map(tuple, near_duplicates.document_groups(spark, root).collect())) == [
        (2, 2, 2, True), (3, 2, 2, False), (4, 1, 4, True), (9, 0, 9, True)]
    assert sorted(map(tuple, jaccard_join.linked_documents(spark, root).collect())) == [(2, 2, 2), (3, 2, 2), (4, 1, 4), (9, 0, 9)]
    empty = new_run_dir(spark, "groups")
    spark.createDataFrame([], DOCS).write.parquet(f"{empty}/documents.parquet")
    assert jaccard_join.linked_documents(spark, empty).count() == 0
