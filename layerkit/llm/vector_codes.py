"""Vectors as short codes: product quantization in exact whole numbers.

Components are scaled and rounded down, vectors are cut into parts, and each part
is replaced by the index of the nearest entry of its codebook. All arithmetic is
exact, so the result does not depend on how rows are dealt over tasks.

Distances come from matrix products. Floating-point products are fast but exact
only up to 2**53, so whole numbers are broken into limbs that are short enough;
the limbs' products are put together again in 64-bit integers. Of equally near
entries the first one counts.

A round of training is one pass over the vectors. Every task adds up its own parts
for each codebook entry, and only these sums, as many as there are entries, are
shuffled and collected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.storage import saved
from layerkit.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_ROWS = 4096


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    limbs = []
    while values.size and max(values.max(), -values.min()) > 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``rows @ columns.T`` of int64 matrices, exact if the results fit in 64 bits."""
    bits = (53 - max(1, rows.shape[1]).bit_length()) // 2
    out = np.zeros((len(rows), len(columns)), dtype=np.int64)
    right = _limbs(columns, bits)
    for i, a in enumerate(_limbs(rows, bits)):
        for j, b in enumerate(right):
            out += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the first of several) and the squared distance."""
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(parts, entries)
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(parts)), index] + (parts * parts).sum(axis=1)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            rows = batch.iloc[at : at + BLOCK_ROWS]
            yield rows, np.stack(rows["vector"].to_numpy()).astype(np.int64)


def _part_sums(codebooks: np.ndarray):
    """Per task: count and sum of the parts nearest to every codebook entry."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((n_parts, n_entries), dtype=np.int64)
        sums = np.zeros(codebooks.shape, dtype=np.int64)
        for _, vectors in _blocks(batches):
            for p in range(n_parts):
                parts = vectors[:, p * width : (p + 1) * width]
                index, _ = nearest_entries(parts, codebooks[p])
                np.add.at(counts[p], index, 1)
                np.add.at(sums[p], index, parts)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})
    return run


def _encode(codebooks: np.ndarray):
    n_parts, _, width = codebooks.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, vectors in _blocks(batches):
            found = [nearest_entries(vectors[:, p * width : (p + 1) * width], codebooks[p]) for p in range(n_parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "code": [c.tobytes() for c in codes],
                                "error": sum(distance for _, distance in found)})
    return run


def whole_number_vectors(embeddings: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = SCALE,
                         parts: int = PARTS) -> DataFrame:
    """``id``, ``label`` and ``vector`` of whole numbers, of equal length divisible by ``parts``.

    Vectors that are null or hold null or non-finite components are left out;
    shorter ones are filled up with zeros. Scaled components must stay below 2**27
    in size, so that distances fit in 64 bits; a larger one ends the job with an error.
    """
    usable = embeddings.where(F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    too_large = F.raise_error(F.lit("a vector component is too large for exact distances")).cast("bigint")
    scaled = usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(
        vector_col, lambda x: F.when(F.abs(x.cast("double") * scale) < 1 << 27, F.floor(x.cast("double") * scale))
        .otherwise(too_large)).alias("vector"))
    longest = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    return scaled.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector"))))


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) by k-means in whole numbers.

    They start as the parts of the vectors with the smallest ids (null ids last,
    equal ids by their components). Each round assigns every part to its nearest
    entry and moves each entry to the rounded-down mean of its parts; an entry
    without parts stays. With fewer vectors than ``entries`` there are as many entries.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 1), dtype=np.int64)
    start = np.array([r.vector for r in first], dtype=np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    width = codebooks.shape[2]
    for _ in range(rounds):
        sums = vectors.mapInPandas(_part_sums(codebooks), "part int, entry int, n long, sums array<long>")
        totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(
            *[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        codebooks = codebooks.copy()
        for part, entry, n, total in totals.collect():
            codebooks[part, entry] = np.array(total, dtype=np.int64) // n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (a byte per part) and ``error`` (squared distance to what the code stands for)."""
    schema = vectors.select("id", "label").schema
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return vectors.mapInPandas(_encode(codebooks), f"{fields}, code binary, error long")


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code and error, the error summed over its label, and a digest of the codebooks."""
    vectors = saved(whole_number_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", "label"),
                    "whole-vectors")
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode_vectors(vectors, codebooks), "vector-codes")
    by_label = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of_label"])).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
