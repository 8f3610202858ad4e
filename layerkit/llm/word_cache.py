"""Work on texts through their distinct words, in bounded memory.

Arrow splits the texts of a batch and numbers their distinct words; only these
reach Python code, and results of frequent words are kept between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LARGEST = 400_000
LONGEST_WORD = 48
BLOCK_BYTES = 1 << 21


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct space-separated words, the number of each word in order, and where each text begins."""
    parts = pc.split_pattern(texts.fill_null(""), " ")
    words = pc.dictionary_encode(parts.flatten())
    return words.dictionary, words.indices.to_numpy(), parts.offsets.to_numpy() - parts.offsets[0].as_py()


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Like :func:`numbered_words`, with the words as Python strings."""
    words, numbers, offsets = numbered_words(texts)
    return words.to_pylist(), numbers, offsets


class WordCache(dict):
    """A dict from words to results that computes missing ones and holds a bounded number.

    When half full it becomes the older half and a new one begins; words that
    are still in use move over, the others go with the older half.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def look_up(self, words: list[str]) -> list:
        """The result of each of some distinct words."""
        if len(self) > LARGEST // 2:
            self.older = dict(self)
            self.clear()
        older = self.older
        self.update((w, older[w]) for w in words if w in older and w not in self)
        new = [w for w in words if w not in self]
        self.update(zip(new, self.compute(new)))
        results = list(map(self.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_WORD:
                del self[word]
        return results


def join_lists(lists: list[bytes], numbers: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Replace each number by its list of 32-bit ids (as bytes) and join the lists of each text."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
    return join_runs(np.frombuffer(b"".join(lists), dtype=np.int32), sizes, numbers, offsets)


def join_runs(flat: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Like :func:`join_lists`, for lists that lie end to end in ``flat`` and have these sizes."""
    starts = np.cumsum(sizes) - sizes
    taken = sizes[numbers]
    ends = np.concatenate(([0], np.cumsum(taken)))
    place = np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], taken)
    return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(flat[place], pa.int32()))


def row_blocks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``BLOCK_BYTES`` each, one row at least."""
    if not len(column):
        return iter(())
    sizes = pc.binary_length(column) if not pa.types.is_list(column.type) else pc.multiply(pc.list_value_length(column), 4)
    block = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)]
    return zip(cuts[:-1], cuts[1:])


def with_column_by_blocks(docs: DataFrame, source: str, name: str, kind: T.DataType,
                          compute: Callable[[pa.Array], pa.Array], keep_source: bool = True) -> DataFrame:
    """Add a column computed by an Arrow function from column ``source``, a few megabytes at a time."""
    kept = [i for i, c in enumerate(docs.columns) if keep_source or c != source]
    fields = [docs.schema.fields[i] for i in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(source)
            for start, end in row_blocks(batch.column(at)):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), compute(part.column(at))],
                                                 [*(f.name for f in fields), name])

    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(name, kind)]))
