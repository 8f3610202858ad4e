"""Groups of documents whose shingle sets are similar, for any way of sketching and comparing sets.

1. One pass over the texts yields each set's size, digest and band keys. Exact
   copies share a digest and are one class from here on.
2. Classes that share a band are candidates. Each is joined to the least class of
   its bands, and connected components over these edges give clusters that hold
   every link.
3. Only sets of clustered classes are compared. A cluster of bounded size is one
   cell, compared in one task. A larger one is first linked to its bands' least
   classes, which settles most of it. Then only pairs with a class outside its
   largest group are left: the other classes meet every block of the cluster, and
   nothing is compared inside the largest group. So the work grows with the classes
   that stay apart, not with the square of the cluster.
4. Components of the confirmed links are the groups.

Links are always confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.components import connected_components
from layerkit.llm.storage import saved
from layerkit.llm.text_hashing import mix64, shingle_sets

# Shingles in one block of a cluster (16 MB).
BLOCK_SHINGLES = 1 << 21
# Hash functions that make up one band; documents that agree in all of them are candidates.
BAND_WIDTH = 3


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for every ``BAND_WIDTH`` sketch values."""
    keys = np.arange(len(values) // BAND_WIDTH, dtype=np.uint64)
    for column in values.reshape(-1, BAND_WIDTH).T:
        keys = mix64(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` or more of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class Cell:
    """Sets to compare in one task, and the groups they are known to be in.

    Every set of ``first`` is compared with every set of ``second``; both are
    positions in ``sets``, and the same array if a cluster is compared with itself.
    """

    def __init__(self, sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, groups: np.ndarray, percent: int):
        self.sets, self.first, self.second, self.groups, self.percent = sets, first, second, groups, percent
        self.links: list[tuple[int, int]] = []

    def link_if_similar(self, a: int, b: int) -> bool:
        """Confirm a pair on its full sets unless it is connected already; join the groups of similar sets."""
        if self.groups[a] == self.groups[b] or not similar(self.sets[a], self.sets[b], self.percent):
            return False
        self.groups[self.groups == self.groups[a]] = self.groups[b]
        self.links.append((a, b))
        return True


def _sketch(width: int, kind: str, bands_of: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch["text"].tolist(), width, kind):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(bands_of(shingles) if len(shingles) else None)
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"], "n_shingles": sizes,
                                "digest": digests, "bands": bands})
    return run


def _sets(width: int, kind: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"cluster": batch["cluster"], "digest": batch["digest"],
                                "shingles": [s.tobytes() for s in shingle_sets(batch["text"].tolist(), width, kind)]})
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [similar(np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64), percent)
                    for x, y in zip(batch["a_set"], batch["b_set"])]
            yield batch.loc[kept, ["a", "b"]]
    return run


def _compare_cells(compare: Callable[[Cell], None], percent: int):
    """Find links cell by cell over rows sorted by cell."""
    keys = ["cluster", "row", "column"]

    def links(rows: pd.DataFrame) -> list[tuple[bytes, bytes]]:
        side, digests = rows["side"].to_numpy(), rows["digest"].tolist()
        first = np.flatnonzero(side != 1)
        second = first if (side == 2).all() else np.flatnonzero(side != 0)
        if not len(first) or not len(second):
            return []
        cell = Cell([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], first, second,
                    pd.factorize(rows["known"])[0], percent)
        compare(cell)
        return [(digests[a], digests[b]) for a, b in cell.links]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            if waiting and (waiting[0][keys].iloc[0] == batch[keys].iloc[-1]).all():
                waiting.append(batch)
                continue
            done = pd.concat([*waiting, batch[~last]], ignore_index=True)
            waiting = [batch[last]]
            yield pd.DataFrame([x for _, cell in done.groupby(keys, sort=False) for x in links(cell)], columns=["a", "b"])
        if waiting:
            yield pd.DataFrame(links(pd.concat(waiting, ignore_index=True)), columns=["a", "b"])
    return run


def _cells_of_large(large: DataFrame, sets: DataFrame, candidates: DataFrame, percent: int,
                    block: int) -> tuple[DataFrame, DataFrame]:
    """First links in large clusters, and the cells that are left to compare there."""
    least = candidates.groupBy("a").agg(F.min("b").alias("b")).join(large.select(F.col("digest").alias("a")), "a")
    pairs = least.join(sets.select(F.col("digest").alias("a"), F.col("shingles").alias("a_set")), "a") \
        .join(sets.select(F.col("digest").alias("b"), F.col("shingles").alias("b_set")), "b")
    links = saved(pairs.mapInPandas(_confirm(percent), "a binary, b binary"), "first-links")
    known = connected_components(links)
    known = saved(large.join(known, large["digest"] == known["node"], "left").select(
        "cluster", "digest", "n_shingles", F.coalesce("component", "digest").alias("known")), "known-groups")
    sizes = known.groupBy("cluster", "known").agg(F.sum("n_shingles").alias("n"))
    plan = saved(sizes.groupBy("cluster").agg(F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("n")).select(
        "cluster", F.col("main.known").alias("main"), F.ceil(F.col("n") / block).alias("rows"),
        F.ceil((F.col("n") - F.col("main.n")) / block).alias("columns")), "cluster-plans")
    own_row, own_column = F.pmod(F.xxhash64("digest"), "rows"), F.pmod(F.xxhash64("digest", F.lit(1)), "columns")
    open_ones = known.join(plan.where("columns > 0"), "cluster")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    member = open_ones.select("cluster", "digest", "known", own_row.alias("row"), every("columns").alias("column"), F.lit(0).alias("side"))
    apart = open_ones.where("known != main").select("cluster", "digest", "known", every("rows").alias("row"),
                                                    own_column.alias("column"), F.lit(1).alias("side"))
    return links, member.unionByName(apart).join(sets.select("digest", "shingles"), "digest")


def similarity_groups(docs: DataFrame, bands_of: Callable[[np.ndarray], np.ndarray], compare: Callable[[Cell], None],
                      id_col: str, text_col: str, width: int, percent: int, kind: str = "spaced",
                      block: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` or more of their union, directly or through others.

    ``bands_of`` gives a set's band keys; ``compare`` links the similar sets of a cell.
    Returns one row per input row: ``id``, ``text_key`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the least id in its group) and ``keeper``
    (true for the row, or identical repeated rows, that stands for the group).
    A text shorter than a shingle counts as one shingle. Null texts and texts
    without words have an empty set, belong to no group and keep their own id.
    Null ids sort first; a group whose least id is null has a null component.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                         F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = saved(source.mapInPandas(
        _sketch(width, kind, bands_of), f"id {id_type}, text_key long, n_shingles long, digest binary, bands array<long>"),
        "set-sketches")
    filled = sketches.where("digest is not null")
    classes = saved(filled.groupBy("digest").agg(F.min(F.struct("id", "text_key")).alias("first"),
                                                 F.max("n_shingles").alias("n_shingles"),
                                                 F.first("bands").alias("bands")), "text-classes")

    banded = classes.select("digest", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
                   .where("low != high").select("band", "low"), "shared-bands")
    candidates = saved(banded.join(shared, "band").select(F.col("digest").alias("a"), F.col("low").alias("b"))
                       .where("a != b").distinct(), "candidates")
    clusters = connected_components(candidates)
    members = saved(clusters.join(classes, clusters["node"] == classes["digest"]).select(
        F.col("component").alias("cluster"), "digest", "n_shingles", F.col("first.id").alias("first_id"),
        F.col("first.text_key").alias("first_key")), "members")

    texts = source.join(members, source["id"].eqNullSafe(members["first_id"]) & (source["text_key"] == members["first_key"]))
    # Repeated rows of a first document all meet its class here; one of them stands for it.
    texts = texts.groupBy("digest").agg(*[F.first(c).alias(c) for c in ("cluster", "text")])
    sets = saved(texts.select("cluster", "digest", "text").mapInPandas(
        _sets(width, kind), "cluster binary, digest binary, shingles binary"), "clustered-sets")

    sizes = saved(members.groupBy("cluster").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > block).select("cluster"),
                  "large-clusters")
    cells = sets.join(sizes, "cluster", "left_anti").select(
        "cluster", "digest", F.col("digest").alias("known"), F.lit(0).cast("bigint").alias("row"),
        F.lit(0).cast("bigint").alias("column"), F.lit(2).alias("side"), "shingles")
    links = None
    if not sizes.isEmpty():
        large = members.join(sizes, "cluster").select("cluster", "digest", "n_shingles")
        links, more = _cells_of_large(large, sets, candidates, percent, block)
        cells = cells.unionByName(more.select(*cells.columns))
    keys = ["cluster", "row", "column"]
    found = cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_compare_cells(compare, percent), "a binary, b binary")

    linked = connected_components(found if links is None else found.unionByName(links))
    named = saved(linked.join(classes, linked["node"] == classes["digest"]).select("digest", "component", "first"), "linked-classes")
    least = named.groupBy("component").agg(F.min("first").alias("group_first"))
    grouped = named.join(saved(least, "groups"), "component").select("digest", "group_first")
    labels = saved(classes.join(grouped, "digest", "left")
                   .select("digest", F.coalesce("group_first", "first").alias("group_first")), "class-groups")
    is_first = F.col("group_first.id").eqNullSafe(F.col("id")) & (F.col("group_first.text_key") == F.col("text_key"))
    empty = F.col("digest").isNull()
    return sketches.drop("bands").join(labels, "digest", "left").select(
        "id", "text_key", "n_shingles", F.when(empty, F.col("id")).otherwise(F.col("group_first.id")).alias("component_id"),
        (empty | is_first).alias("keeper"))
