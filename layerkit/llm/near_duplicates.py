"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document's set holds the hashes of its distinct word shingles. For each of
``REGISTERS`` hash functions the least exponential value over the set is kept
as one register on an exponential scale, so registers of a union are the
maxima of the registers, and similar sets share most of them. Runs of three
registers form bands; documents that share a band are candidates.

The documents of a cluster of candidates are compared by a joint likelihood of their
registers, which rules pairs out; an exact count over the full sets confirms the rest.

At similarity 0.8 a link fails to share any of 20 bands with probability 6e-7.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.set_groups import BAND_WIDTH, Cell, band_keys, similarity_groups
from layerkit.llm.text_hashing import mix64
from layerkit.sources.tables import read_table

BANDS = 20
REGISTERS = BANDS * BAND_WIDTH
SCALE_BASE = 1.001
RATE = 20.0
TOP_REGISTER = 65535
# A pair is ruled out when the likelihood puts its similarity this far below the wanted one (about five deviations).
ESTIMATE_SLACK = 0.26

_MULTIPLIERS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one non-empty set of 64-bit hashes."""
    least = np.array([(shingles * m).min() for m in _MULTIPLIERS])
    uniform = np.minimum((least.astype(np.float64) + 1.0) * 2.0**-64, 1 - 2.0**-53)
    exponential = -np.log1p(-uniform) / RATE
    levels = np.floor(1 - np.log(exponential) / np.log(SCALE_BASE)) + TOP_REGISTER // 4
    return np.clip(levels, 0, TOP_REGISTER).astype(np.uint16)


def register_bands(shingles: np.ndarray) -> np.ndarray:
    return band_keys(registers(shingles))


def surely_below(equal: np.ndarray, above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                 similarity: float) -> np.ndarray:
    """Whether the maximum-likelihood similarity of two sketches is less than ``similarity``.

    ``equal``, ``above`` and ``below`` count registers where the first sketch
    equals, exceeds or falls short of the second. The log-likelihood is
    concave, so its slope at ``similarity`` tells on which side the maximum lies.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    j = np.minimum(similarity, 0.999 * np.minimum(u / v, v / u))
    c = (SCALE_BASE - 1) / SCALE_BASE
    log_base = np.log(SCALE_BASE)
    x, y = u - v * j, v - u * j
    p, q = -np.log1p(-c * x) / log_base, -np.log1p(-c * y) / log_base
    dp, dq = -v * c / (1 - c * x) / log_base, -u * c / (1 - c * y) / log_base
    return above * dp / p + below * dq / q - equal * (dp + dq) / (1 - p - q) < 0


def link_by_registers(cell: Cell) -> None:
    """Link the similar sets of a cell: the registers rule pairs out, the full sets confirm the rest."""
    regs = np.stack([registers(s) for s in cell.sets])
    sizes = np.array([len(s) for s in cell.sets], dtype=np.float64)
    for a in cell.second:
        others = cell.first[cell.first > a] if cell.first is cell.second else cell.first
        others = others[cell.groups[others] != cell.groups[a]]
        fits = 100 * np.minimum(sizes[others], sizes[a]) >= cell.percent * np.maximum(sizes[others], sizes[a])
        others = others[fits]
        equal = (regs[others] == regs[a]).sum(axis=1)
        above = (regs[others] > regs[a]).sum(axis=1)
        possible = ~surely_below(equal, above, REGISTERS - equal - above, sizes[others], sizes[a],
                                 cell.percent / 100 - ESTIMATE_SLACK)
        for b in others[possible][np.argsort(-equal[possible], kind="stable")]:
            cell.link_if_similar(a, b)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, **options) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    See :func:`similarity_groups` for the columns, and for null, empty and repeated rows.
    """
    return similarity_groups(docs, register_bands, link_by_registers, id_col, text_col, width, percent, **options)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The document with the least id stays. Repeated rows count as one document;
    documents without any word are no duplicates and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, width, percent)
    gone = found.where(~F.col("keeper")).select(F.col("id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    kept = docs.withColumn("_text_key", F.xxhash64(F.col(text_col)))
    kept = kept.join(gone, kept[id_col].eqNullSafe(gone["gone_id"]) & (kept["_text_key"] == gone["gone_key"]), "left_anti")
    return kept.dropDuplicates([id_col, "_text_key"]).drop("_text_key")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all ``documents`` by similarity of their four-word shingles; one row per document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), width=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
