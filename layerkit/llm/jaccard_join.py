"""Joining documents by the Jaccard similarity of their word n-grams, with signature trees.

A signature is a bitmap with one bit for the hash of each n-gram. The leaves of a
tree are documents in order of size; a higher node holds the OR of its bitmaps and the
range of its sizes. Two trees are walked together: a pair of nodes is left out if even
the greatest overlap that its bitmaps allow is too small for its smallest documents.
What reaches the leaves is confirmed on the full sets.

The greatest overlap is exact. An n-gram that two documents share sets the same bit in
both. So they share at most as many n-grams as common bits, and as many more as one of
them has n-grams beyond its own bits (those that fell on a bit already set).

MinHash bands bring documents that may be similar into the same task; at a similarity
of 0.85 a link fails to share any of them with probability 5e-9. Pairs that are already
connected through others are not compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.set_groups import Cell, band_keys, similarity_groups
from layerkit.llm.text_hashing import mix64
from layerkit.sources.tables import read_table

SIGNATURE_BITS = 4096
FAN_OUT = 16
MIN_HASHES = 60

_MULTIPLIERS = mix64(np.arange(1001, 1001 + MIN_HASHES, dtype=np.uint64)) | np.uint64(1)


def min_hash_bands(shingles: np.ndarray) -> np.ndarray:
    return band_keys(np.array([(shingles * m).min() for m in _MULTIPLIERS]))


class SignatureTree:
    """Levels of nodes over sets in order of size, leaves first. Every node has up to ``FAN_OUT`` children."""

    def __init__(self, cell: Cell, members: np.ndarray):
        self.members = np.array(sorted(members, key=lambda i: (len(cell.sets[i]), int(cell.sets[i][0]))))
        bits = np.zeros((len(members), SIGNATURE_BITS // 8), dtype=np.uint8)
        for row, i in zip(bits, self.members):
            slots = np.unique(mix64(cell.sets[i]) % np.uint64(SIGNATURE_BITS)).astype(np.int64)
            np.bitwise_or.at(row, slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8))
        bits = bits.view(np.uint64)
        sizes = np.array([len(cell.sets[i]) for i in self.members])
        beyond = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, beyond)]
        while len(self.levels[-1][0]) > 1:
            starts = np.arange(0, len(self.levels[-1][0]), FAN_OUT)
            self.levels.append(tuple(f.reduceat(x, starts) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum), self.levels[-1])))

    def children(self, level: int, node: int) -> np.ndarray:
        return np.arange(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0])))

    def leaves(self, level: int, node: int) -> np.ndarray:
        return self.members[node * FAN_OUT**level : (node + 1) * FAN_OUT**level]


def _possible(a: SignatureTree, level: int, node: int, b: SignatureTree, b_level: int, nodes: np.ndarray, percent: int) -> np.ndarray:
    """The ``nodes`` of ``b`` that may hold a set similar to one below ``node`` of ``a``, the most promising first."""
    bits, low, high, beyond = (x[node] for x in a.levels[level])
    b_bits, b_low, b_high, b_beyond = (x[nodes] for x in b.levels[b_level])
    overlap = np.bitwise_count(bits & b_bits).sum(axis=1, dtype=np.int64) + np.minimum(beyond, b_beyond)
    overlap = np.minimum(overlap, np.minimum(high, b_high))
    left = (100 + percent) * overlap >= percent * (low + b_low)
    return nodes[left][np.argsort(-overlap[left], kind="stable")]


def _walk(cell: Cell, a: SignatureTree, level: int, node: int, b: SignatureTree, b_level: int, nodes: np.ndarray) -> None:
    """Walk down from ``node`` of one tree and ``nodes`` of the other, and link similar leaves."""
    for other in _possible(a, level, node, b, b_level, nodes, cell.percent):
        groups = cell.groups[a.leaves(level, node)]
        other_groups = cell.groups[b.leaves(b_level, other)]
        if groups[0] == other_groups[0] and (groups == groups[0]).all() and (other_groups == groups[0]).all():
            continue
        if level == b_level == 0:
            cell.link_if_similar(a.members[node], b.members[other])
            continue
        below = b.children(b_level, other) if b_level else np.array([other])
        for child in a.children(level, node) if level else [node]:
            # A tree that meets itself has every pair of nodes twice; one of the two is enough.
            twice = a is b and node == other and level == b_level
            _walk(cell, a, max(level - 1, 0), child, b, max(b_level - 1, 0), below[below >= child] if twice else below)


def link_by_signatures(cell: Cell) -> None:
    """Link the similar sets of a cell by walking its signature trees."""
    first = SignatureTree(cell, cell.first)
    second = first if cell.second is cell.first else SignatureTree(cell, cell.second)
    _walk(cell, first, len(first.levels) - 1, 0, second, len(second.levels) - 1, np.array([0]))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85,
                   **options) -> DataFrame:
    """Group documents linked by n-grams of ``width`` words; see :func:`similarity_groups` for columns and odd rows."""
    return similarity_groups(docs, min_hash_bands, link_by_signatures, id_col, text_col, width, percent, **options)


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` with the least document that they reach over links of 85 % similarity."""
    found = jaccard_groups(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
