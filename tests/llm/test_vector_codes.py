"""Vector codes against plain Python integers. All vectors are built by the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from layerkit.llm import vector_codes
from layerkit.workspace import new_run_dir

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, code string"


def test_products_are_exact_whatever_the_size():
    pick = random.Random(1)
    for size in (3, 1 << 20, 1 << 27):
        a, b = ([[pick.randint(-size, size) for _ in range(9)] for _ in range(n)] for n in (7, 5))
        expected = [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]
        assert vector_codes.exact_products(np.array(a), np.array(b)).tolist() == expected


def _expected(rows):
    """The whole result with Python integers."""
    kept = [(i, label, [math.floor(x * 1024) for x in v]) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][2]) // 4
    parts = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, _, v in kept}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def assign(p, part):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(4):
        new = [[*book] for book in books]
        for p in range(4):
            groups = {}
            for i in parts:
                groups.setdefault(assign(p, parts[i][p])[1], []).append(parts[i][p])
            for k, members in groups.items():
                new[p][k] = [sum(column) // len(members) for column in zip(*members)]
        books = new
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = {i: [assign(p, parts[i][p]) for p in range(4)] for i in parts}
    errors = {i: sum(d for d, _ in c) for i, c in coded.items()}
    by_label = {}
    for i, label, _ in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    return {(i, "".join(f"{k:02x}" for _, k in coded[i]), errors[i], by_label[label], digest) for i, label, _ in kept}


def test_codes_match_plain_integers(spark):
    pick, root = random.Random(2), new_run_dir(spark, "vectors")

    def vector():  # a coarse grid gives ties and repeated vectors
        return [pick.randint(-3, 3) / 4 for _ in range(8)]

    rows = [(i * 7 % 401, vector(), pick.choice([1, 1, 1, 2, None])) for i in range(401)]
    rows += [(900, None, 1), (901, [None] + [0.5] * 7, 1), (902, [math.nan] + [0.5] * 7, 1), (903, [math.inf] * 8, 1)]
    spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(5).write.parquet(f"{root}/embeddings.parquet")
    found = vector_codes.compressed_embeddings(spark, root).collect()
    assert len(found) == 401 and {tuple(r) for r in found} == _expected(rows)


def test_few_vectors_and_empty_table(spark):
    few, none = new_run_dir(spark, "vectors"), new_run_dir(spark, "vectors")
    spark.createDataFrame([(1, [0.5, 1.0, 0.0, 0.0, 2.0], 3, "a", "b", "c"), (2, [0.5], None, "a", "b", "c"),
                           (2, [0.5], None, "a", "b", "c"), (None, [9.0], 3, "a", "b", "c")], SCHEMA).write.parquet(f"{few}/embeddings.parquet")
    found = vector_codes.compressed_embeddings(spark, few).collect()
    assert len(found) == 4 and all(r.error == r.label_error == 0 for r in found)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{none}/embeddings.parquet")
    assert vector_codes.compressed_embeddings(spark, none).count() == 0


def test_component_beyond_the_exact_range_ends_the_job(spark):
    rows = spark.createDataFrame([(1, [1e30], 1, "a", "b", "c")], SCHEMA)
    with pytest.raises(Exception, match="too large for exact distances"):
        vector_codes.whole_number_vectors(rows, "vec_id", "embedding", "label").collect()
