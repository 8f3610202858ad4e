"""Ranked lexical search: the best documents for each of many items, by a dual-tree search.

A document's score for an item is the sum, over the item's distinct terms, of the
term's weight times the term's impact in the document. Both are whole numbers from
zero up, so an upper bound for a group of items and a group of documents is the
product of the greatest weights and the greatest impacts of each term.

1. One pass over the texts counts the terms of the items in every document. What the
   weights need, such as how many documents hold a term, is counted from its result.
2. Every task puts its documents into trees whose nodes hold the greatest impact of
   each term, and meets them with a tree over the items. A pair of nodes is left out
   as a whole if its bound is below the weakest k-th score that an item of the node has
   so far. Leaves are single items and documents, so their bounds are the scores.
   Nothing is estimated: what is left out cannot reach the k best.
3. The k best of all tasks are ranked.

Items come in blocks of bounded length, so what is sent to the tasks is bounded too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.storage import saved
from layerkit.llm.text_hashing import blocks, word_hashes
from layerkit.sources.tables import read_table

# Largest block of items, in characters and in items.
BLOCK_CHARS, BLOCK_ITEMS = 1 << 17, 1024
FAN_OUT = 8
# Largest tree over documents, in leaves and in leaves times terms.
TREE_ROWS, TREE_CELLS = 4096, 1 << 23
WEIGHT_SCALE, IMPACT_SCALE = 1000, 1_000_000


def _count_terms(vocabulary: np.ndarray):
    """Count the terms of ``vocabulary`` (sorted hashes) in each text, and all terms."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in blocks(texts):
                hashes, offsets = word_hashes(texts[start:end], "terms")
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[place] == hashes)
                doc = np.searchsorted(offsets, hit, "right") - 1
                pairs, times = np.unique(doc * len(vocabulary) + place[hit], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(1, end - start) * len(vocabulary))
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), "n_terms": np.diff(offsets),
                                    "terms": np.split(pairs % len(vocabulary), cuts), "times": np.split(times, cuts)})
    return run


def _levels(rows: np.ndarray) -> list[np.ndarray]:
    """A tree of coordinate maxima: ``rows`` themselves, then nodes of ``FAN_OUT`` each, up to a few roots."""
    levels = [rows]
    while len(levels[-1]) > FAN_OUT:
        whole = len(levels[-1]) // FAN_OUT * FAN_OUT
        nodes = levels[-1][:whole].reshape(-1, FAN_OUT, rows.shape[1]).max(axis=1)
        rest = levels[-1][whole:].max(axis=0, keepdims=True, initial=0)
        levels.append(np.concatenate((nodes, rest)) if whole < len(levels[-1]) else nodes)
    return levels


def _children(nodes: np.ndarray, size: int) -> np.ndarray:
    """The nodes below ``nodes`` on a level of ``size`` nodes."""
    below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    return below[below < size]


class ItemSearch:
    """The k best documents seen so far for each item."""

    def __init__(self, weights: np.ndarray, k: int):
        """``weights``: one row per item, one column per term."""
        # Items that share their weightiest term stand together, so that a node's maxima stay low.
        self.order = np.argsort(weights.argmax(axis=1), kind="stable")
        self.k, self.items = k, [np.ascontiguousarray(level.T) for level in _levels(weights[self.order])]
        self.kth = np.ones(len(weights))
        self.ids = [np.empty(0, dtype=np.int64) for _ in weights]
        self.scores = [np.empty(0) for _ in weights]

    def add(self, ids: np.ndarray, impacts: list[np.ndarray], terms: list[np.ndarray]) -> None:
        """Search documents given by the impacts of their terms, none of them without any."""
        order = np.argsort([t[i.argmax()] for t, i in zip(terms, impacts)], kind="stable")
        rows = np.zeros((len(ids), self.items[0].shape[0]))
        for row, i in zip(rows, order):
            row[terms[i]] = impacts[i]
        self.doc_ids, self.docs = ids[order], _levels(rows)
        top = len(self.items) - 1
        self._meet(top, np.arange(self.items[top].shape[1]), len(self.docs) - 1, np.arange(len(self.docs[-1])))

    def _meet(self, a: int, items: np.ndarray, b: int, docs: np.ndarray) -> None:
        """Meet item nodes of level ``a`` with sibling document nodes of level ``b``.

        At the leaves of both trees the bounds are the scores. Above, only pairs that
        can still reach an item's k best are followed, the most promising ones first.
        """
        maxima = self.docs[b][docs]
        columns = np.flatnonzero(maxima.any(axis=0))
        bounds = maxima[:, columns] @ self.items[a][columns][:, items]
        if a == b == 0:
            self._rank(items, bounds, self.doc_ids[docs])
            return
        for d in np.argsort(-bounds.max(axis=1)):
            weakest = np.minimum.reduceat(self.kth, np.arange(0, len(self.kth), FAN_OUT**a))
            left = items[bounds[d] >= weakest[items]]
            if len(left):
                below = _children(left, self.items[a - 1].shape[1]) if a else left
                self._meet(max(a - 1, 0), below, max(b - 1, 0),
                           _children(docs[d : d + 1], len(self.docs[b - 1])) if b else docs[d : d + 1])

    def _rank(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.kth[items]
        for column in np.flatnonzero(good.any(axis=0)):
            item, new = items[column], good[:, column]
            all_ids = np.concatenate((self.ids[item], ids[new]))
            all_scores = np.concatenate((self.scores[item], scores[new, column]))
            top = np.lexsort((all_ids, -all_scores))[: self.k]
            self.ids[item], self.scores[item] = all_ids[top], all_scores[top]
            if len(top) == self.k:
                self.kth[item] = all_scores[top[-1]]

    def found(self) -> pd.DataFrame:
        rows = np.repeat(self.order, [len(s) for s in self.scores])
        return pd.DataFrame({"item_row": rows, "id": np.concatenate(self.ids),
                             "score": np.concatenate(self.scores).astype(np.int64)})


def _search(item_terms: list[np.ndarray], term_weights: np.ndarray, n_docs: int, all_terms: int, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros((len(item_terms), len(term_weights)))
        for row, terms in zip(weights, item_terms):
            row[terms] = term_weights[terms]
        search = ItemSearch(weights, k)
        rows = max(1, min(TREE_ROWS, TREE_CELLS // len(term_weights)))
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                lengths = (10 + 90 * part["n_terms"].to_numpy() * n_docs // all_terms).tolist()
                impacts = [1000 * IMPACT_SCALE * t // (1000 * t + 8 * m) for t, m in zip(part["times"], lengths)]
                search.add(part["id"].to_numpy(), impacts, part["terms"].tolist())
        yield search.found()
    return run


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """The distinct items in blocks of bounded length and number, on average."""
    chars, count = items.agg(F.sum(F.length("text")), F.count("*")).first()
    n = max(1, math.ceil((chars or 0) / BLOCK_CHARS), math.ceil(count / BLOCK_ITEMS))
    for i in range(n):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).distinct().collect()


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The k highest-scoring documents for each item: ``item_id``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters; A-Z equal a-z. Rare
    terms weigh more; more occurrences and shorter documents have more impact.
    Documents without any of the item's terms are not listed, and equal scores rank by
    ascending id. Null and empty texts have no terms. Rows without an id take no part;
    a repeated document row is listed again, a repeated item row is not.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(text_col).alias("text")).where(
        "item_id is not null and text is not null")
    id_type = wanted.schema["item_id"].dataType.simpleString()
    parts = [spark.createDataFrame([], f"item_id {id_type}, id long, score long")]
    for block in _item_blocks(wanted):
        hashes, offsets = word_hashes([r.text for r in block], "terms")
        vocabulary, index = np.unique(hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        counted = saved(texts.mapInPandas(_count_terms(vocabulary), "id long, n_terms long, terms array<int>, times array<long>"),
                        "term-counts")
        n_docs, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            continue
        # At most one row for each term of the block.
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1)))
                            for t in range(len(vocabulary))], dtype=np.float64)
        item_terms = [np.unique(index[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        found = saved(counted.where(F.size("terms") > 0).mapInPandas(
            _search(item_terms, weights, n_docs, all_terms, k), "item_row int, id long, score long"), "best-documents")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item_row int, item_id {id_type}")
        parts.append(found.join(F.broadcast(names), "item_row").select("item_id", "id", "score"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    found = best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
