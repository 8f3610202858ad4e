"""Benchmark decontamination: short test items inside long documents.

Containment of an item in a document cannot be read from two MinHash sketches
when the document is a thousand times larger. So only items are sketched: an
item keeps the least hashes of its shingle set, and every shingle of every
document is looked up among them. Items are partitioned by size, and each
partition keeps as many hashes as make a miss impossible: with at most ``m``
shingles absent from the document, one of any ``m + 1`` must be there. Exact
containment over the full shingle set then confirms each candidate.

Items are taken in blocks of bounded size; every block is broadcast and meets
all documents in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.text_hashing import blocks, shingle_hashes, shingle_sets, word_hashes
from layerkit.sources.tables import read_table

BLOCK_CHARS = 32_000_000
FILTER_BITS = 20
_MATCH = "array<struct<item_row: int, shared: int, item_shingles: int>>"


class ItemSketches:
    """Size-partitioned MinHash sketches of one block of test items."""

    def __init__(self, texts: list[str | None], width: int, percent: int):
        self.percent, self.width = percent, width
        self.sets = list(shingle_sets(texts, width, "alphanumeric"))
        hashes, rows = [], []
        for row, shingles in enumerate(self.sets):
            if len(shingles):
                largest = 1 << (len(shingles) - 1).bit_length()
                missing = largest - math.ceil(percent * largest / 100)
                kept = shingles[: missing + 1]
                hashes.append(kept)
                rows.append(np.full(len(kept), row))
        flat = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.rows = (np.concatenate(rows) if rows else np.empty(0, np.int64))[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, texts: list[str | None]) -> list[list[dict]]:
        """Items contained in each text, with exact counts of shared shingles."""
        found: list[list[dict]] = [[] for _ in texts]
        for start, end in blocks(texts):
            shingles, offsets = shingle_hashes(*word_hashes(texts[start:end], "alphanumeric"), self.width)
            maybe = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(self.hashes, shingles[maybe], "left")
            high = np.searchsorted(self.hashes, shingles[maybe], "right")
            hit = high > low
            document = np.searchsorted(offsets, maybe[hit], "right") - 1
            candidates: dict[int, set[int]] = {}
            for d, a, b in zip(document.tolist(), low[hit].tolist(), high[hit].tolist()):
                candidates.setdefault(d, set()).update(self.rows[a:b].tolist())
            for d, rows in candidates.items():
                whole = np.unique(shingles[offsets[d] : offsets[d + 1]])
                for row in sorted(rows):
                    item = self.sets[row]
                    shared = len(np.intersect1d(item, whole, assume_unique=True))
                    if 100 * shared >= self.percent * len(item):
                        found[start + d].append({"item_row": row, "shared": shared, "item_shingles": len(item)})
        return found


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, chosen by a hash of the text."""
    chars = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    n = max(1, math.ceil(chars / BLOCK_CHARS))
    for i in range(n):
        block = items.where(F.pmod(F.xxhash64(text_col), F.lit(n)) == i)
        yield block.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).collect()


def _with_matches(docs: DataFrame, texts: list[str | None], text_col: str, width: int, percent: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(texts)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sketches = ItemSketches(shared.value, width, percent)
        for batch in batches:
            yield pd.Series(sketches.matches(batch.tolist()))

    return docs.withColumn("_matches", F.pandas_udf(find, _MATCH).asNondeterministic()(F.col(text_col)))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Find the test items of which a document holds ``percent`` or more of the shingles.

    Words are runs of letters and digits in any case. Returns one row per
    document row and contained item row: both ids, ``shared`` and
    ``item_shingles`` counts and their ratio ``containment``. An item with
    fewer words than a shingle is one shingle and matches only a document of
    exactly these words. Null texts and texts without words match nothing.
    """
    parts = []
    for block in _item_blocks(items, item_id, text_col):
        found = _with_matches(docs.select(F.col(doc_id).alias("doc_id"), F.col(text_col).alias("text")),
                              [r.text for r in block], "text", width, percent).select("doc_id", F.inline("_matches"))
        numbered = docs.sparkSession.createDataFrame(
            [(row, r.item_id) for row, r in enumerate(block)],
            f"item_row int, item_id {items.schema[item_id].dataType.simpleString()}")
        found = found.join(F.broadcast(numbered), "item_row")
        parts.append(found)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "item_id", "shared", "item_shingles",
                         (F.col("shared") / F.col("item_shingles")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the documents that contain no test item, with all their columns."""
    kept = docs
    for block in _item_blocks(items, item_id, text_col):
        kept = _with_matches(kept, [r.text for r in block], text_col, width, percent).where(F.size("_matches") == 0)
        kept = kept.select(docs.columns)
    return kept


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
