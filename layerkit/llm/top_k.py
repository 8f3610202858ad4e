"""Exact top-k by inner product with a uniform threshold over local score lists.

The components of a vector are dealt to ``LISTS`` slices. A slice's inner
product with the query is a local score; local scores add up to the score.

1. Gather: every task takes the candidates that lead each local list, scores
   them fully and returns the k best scores per query. The k-th best of all
   tasks is a safe cutoff: at least k candidates reach it.
2. Collect: the cutoffs are broadcast with the queries. A candidate whose local
   scores all lie below cutoff / LISTS cannot reach the cutoff; tasks set such
   entries aside and keep the rest.
3. Resolve: the remaining entries' other scores are added exactly, and each task
   returns its k best that reach the cutoff.

Queries come in blocks of fixed size, so what is broadcast is bounded; each
block meets all candidates where they are stored, without moving a vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.storage import saved
from layerkit.sources.tables import read_table

LISTS = 4
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 1024


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows, cut or filled with zeros to ``width``; zeros do not change an inner product."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: min(len(v), width)] = v[:width]
    return out


def _candidate_blocks(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), CANDIDATE_BLOCK):
            part = batch.iloc[at : at + CANDIDATE_BLOCK]
            yield part["id"].to_numpy(), _matrix(part["vector"].tolist(), width)


def _local_scores(queries: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """One matrix of local scores (query by candidate) per slice."""
    for part in np.array_split(np.arange(queries.shape[1]), LISTS):
        yield queries[:, part] @ vectors[:, part].T


def _gather(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.full((len(queries), k), -np.inf)
        for ids, vectors in _candidate_blocks(batches, queries.shape[1]):
            leads = np.zeros((len(queries), len(ids)), dtype=bool)
            total = np.zeros(leads.shape)
            for local in _local_scores(queries, vectors):
                total += local
                kth = min(k, len(ids)) - 1
                leads |= local >= -np.partition(-local, kth, axis=1)[:, kth : kth + 1]
            total[~leads | (query_ids[:, None] == ids[None])] = -np.inf
            both = np.concatenate((top, total), axis=1)
            top = -np.partition(-both, k - 1, axis=1)[:, :k]
        yield pd.DataFrame({"query": np.arange(len(queries)), "scores": list(top)})
    return run


def _resolve(query_ids: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns, scores = (np.empty(0, t) for t in (np.int64, np.int64, np.float64))
        for ids, vectors in _candidate_blocks(batches, queries.shape[1]):
            total = np.zeros((len(queries), len(ids)))
            sufficient = np.zeros(total.shape, dtype=bool)
            for local in _local_scores(queries, vectors):
                total += local
                sufficient |= local >= cutoffs[:, None] / LISTS
            sufficient &= (total >= cutoffs[:, None]) & (query_ids[:, None] != ids[None])
            r, c = np.nonzero(sufficient)
            rows, columns = np.concatenate((rows, r)), np.concatenate((columns, ids[c]))
            scores = np.concatenate((scores, total[r, c]))
            order = np.lexsort((columns, -scores, rows))
            rows, columns, scores = rows[order], columns[order], scores[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows, columns, scores = rows[place < k], columns[place < k], scores[place < k]
        yield pd.DataFrame({"query_id": query_ids[rows], "id": columns, "score": scores.astype(np.int64)})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates for each query by exact inner product.

    Both inputs have a long ``id`` and an array ``vector`` of whole numbers
    whose products add up to less than 2**53. A query's own id is no candidate.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id. Vectors of unequal length are compared over their common part.
    Ids must be unique. Null ids and vectors take no part.
    """
    vectors, queries = (t.where("id is not null and vector is not null") for t in (vectors, queries))
    n = queries.count()
    n_blocks = max(1, -(-n // QUERY_BLOCK))
    spark = vectors.sparkSession
    parts = []
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).select("id", "vector").toPandas()
        if rows.empty:
            continue
        width = max(1, max(len(v) for v in rows["vector"]))
        ids, matrix = rows["id"].to_numpy(), _matrix(rows["vector"].tolist(), width)
        lists = vectors.select("id", "vector").mapInPandas(_gather(ids, matrix, k), "query int, scores array<double>")
        gathered = lists.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("scores")), False)[k - 1].alias("cutoff"))
        cutoffs = np.full(len(ids), -np.inf)
        for query, cutoff in gathered.collect():
            cutoffs[query] = cutoff
        parts.append(saved(vectors.select("id", "vector").mapInPandas(
            _resolve(ids, matrix, cutoffs, k), "query_id long, id long, score long"), "top-k"))
    if not parts:
        parts = [spark.createDataFrame([], "query_id long, id long, score long")]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  scale: int = 64) -> DataFrame:
    """Scale components and round them down, which makes their products exact.

    Vectors that are null or hold a null or non-finite component are left out;
    of rows with the same id one stays.
    """
    usable = embeddings.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    scaled = usable.select(F.col(id_col).alias("id"), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    return scaled.groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth embedding among all others."""
    vectors = saved(whole_vectors(read_table(spark, base_dir, "embeddings")), "whole-vectors")
    found = top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
