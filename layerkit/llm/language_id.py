"""Language identification by cross-parsing against labelled text.

A suffix automaton of each language's sample accepts every substring of it.
Parsing a text greedily into the longest phrases the automaton knows gives few
phrases in the right language and many in others. Phrase counts are weighted
by the logarithm of the sample's length, which makes them code lengths in bits
and comparable between languages with much and little sample text.

All texts of a batch are parsed at once: texts are cut into segments, and one
numpy step moves every segment and language one letter on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.text_hashing import blocks
from layerkit.llm.worker_models import held_model
from layerkit.sources.tables import read_table

UNKNOWN = "und"
SYMBOLS = 64
SEPARATOR, OTHER_LETTER, PADDING = 0, SYMBOLS - 2, SYMBOLS - 1
SEGMENT = 512


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     documents: int = 80, chars: int = 500) -> dict[str, str]:
    """Sample text per language: about ``documents`` texts, ``chars`` characters of each.

    The sample is chosen by a hash of the id over all labelled rows, so its
    size depends on the two bounds and the number of languages only.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return {}
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col(lang_col)]
    chosen = rows.where(F.pmod(F.xxhash64(id_col), size) < documents).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, chars).alias("text")).distinct().collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen):
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(texts[: 2 * documents]) for lang, texts in samples.items()}


class CrossParser:
    """Suffix automata of several languages in one transition table."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters: dict[str, int] = {}
        for text in samples.values():
            for c in text.lower():
                if c.isalpha():
                    letters[c] = letters.get(c, 0) + 1
        common = sorted(letters, key=lambda c: (-letters[c], c))[: OTHER_LETTER - 1]
        self.symbol = _letter_symbols().copy()
        for i, c in enumerate(common, start=1):
            self.symbol[ord(c)] = i
            if len(c.upper()) == 1:
                self.symbol[ord(c.upper())] = i
        tables, self.roots, self.weights, offset = [], [], [], 0
        for lang in self.languages:
            stream = self._symbols(samples[lang])
            table = _cross_parse_table(stream.tolist(), offset)
            tables.append(table)
            self.roots.append(offset)
            self.weights.append(np.log2(max(len(stream), 2)))
            offset += len(table)
        self.table = np.concatenate(tables).ravel()

    def _symbols(self, text: str) -> np.ndarray:
        """Letter symbols of a text, with one separator for each run of other characters."""
        s = self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        keep = np.ones(len(s), dtype=bool)
        keep[1:] = (s[1:] != SEPARATOR) | (s[:-1] != SEPARATOR)
        return s[keep]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, and the letters of each text."""
        streams = [self._symbols(t) for t in texts]
        lengths = np.array([len(s) for s in streams])
        n_segments = np.maximum(1, -(-lengths // SEGMENT))
        first = np.concatenate(([0], np.cumsum(n_segments)))
        grid = np.full(first[-1] * SEGMENT, PADDING, dtype=np.uint8)
        for s, start in zip(streams, first):
            grid[start * SEGMENT : start * SEGMENT + len(s)] = s
        columns = np.ascontiguousarray(grid.reshape(-1, SEGMENT).T)
        roots = np.array(self.roots, dtype=np.int64)[:, None]
        state = np.repeat(roots, first[-1], axis=1)
        count = np.zeros_like(state)
        for column in columns:
            moved = self.table[np.multiply(state, SYMBOLS, dtype=np.int64) + column]
            count += moved & 3
            state = moved >> 2
        count += state != roots
        letters = np.array([np.count_nonzero(s) for s in streams])
        return np.add.reduceat(count, first[:-1], axis=1).T, letters


@cache
def _letter_symbols() -> np.ndarray:
    chars = range(0x110000)
    return np.fromiter((OTHER_LETTER if chr(c).isalpha() else SEPARATOR for c in chars), np.uint8, 0x110000)


def _cross_parse_table(stream: list[int], offset: int) -> np.ndarray:
    """Moves of a greedy parse: next state times four, plus the phrases that end.

    A letter that cannot extend the phrase ends it and starts the next one; a
    letter that the sample lacks is a phrase of its own.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in stream:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in moves[p]:
            moves[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = moves[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(symbol) == q:
                    moves[p][symbol] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    restart = np.full(SYMBOLS, offset * 4 + 1, dtype=np.int32)
    for symbol, target in moves[0].items():
        restart[symbol] = (offset + target) * 4
    table = np.tile(restart + 1, (len(moves), 1))
    table[0] = restart
    for state, out in enumerate(moves):
        for symbol, target in out.items():
            table[state, symbol] = (offset + target) * 4
    table[:, PADDING] = (offset + np.arange(len(moves), dtype=np.int32)) * 4
    return table


def _predict(samples: dict[str, str]):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = held_model(("languages", *sorted(samples.items())), lambda: CrossParser(samples)) if samples else None
        for batch in batches:
            texts = [t or "" for t in batch]
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "phrase_letters": 0.0, "letters": 0},
                               index=range(len(texts)))
            for start, end in blocks(texts, 1 << 20) if parser else ():
                phrases, letters = parser.phrases(texts[start:end])
                bits = phrases * np.array(parser.weights)
                best = bits.argmin(axis=1)
                ahead = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
                some = letters > 0
                part = np.arange(start, end)[some]
                out.loc[part, "lang_pred"] = np.array(parser.languages, dtype=object)[best[some]]
                out.loc[part, "score"] = 1 / np.exp2(-ahead[some]).sum(axis=1)
                out.loc[part, "letters"] = letters[some]
                out.loc[part, "phrase_letters"] = (letters / np.maximum(phrases.min(axis=1), 1))[some]
            yield out
    return run


def with_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text", name: str = "language") -> DataFrame:
    """Add a struct column: ``lang_pred``, ``score``, ``phrase_letters`` and ``letters``.

    ``score`` is the share of the predicted language if each language's weight
    is 2 to the minus its code length; ``phrase_letters`` is the mean number of
    letters that a phrase covers. Null texts and texts without a letter get
    ``und`` and zeros, as do all texts if there are no samples. Ties go to the
    language that sorts first.
    """
    fields = "lang_pred string, score double, phrase_letters double, letters long"
    predict = F.pandas_udf(_predict(samples), fields).asNondeterministic()
    return docs.withColumn(name, predict(F.col(text_col)))


def fold_of(id_col: str = "doc_id"):
    """Which of five folds a document belongs to; fold 0 is held out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         min_phrase_letters: float = 1.5, min_letters: int = 20) -> DataFrame:
    """Drop documents in no known language; fill in missing language labels.

    A document is dropped if it has no letter, or if it has ``min_letters`` and
    even the best language explains it in phrases of fewer than
    ``min_phrase_letters`` letters, as for random characters. With no labelled
    document nothing can be told and all stay.
    """
    samples = language_samples(docs.where(fold_of(id_col) != 0), id_col, text_col, lang_col)
    if not samples:
        return docs
    found = with_language(docs, samples, text_col, "_language").where(
        f"_language.letters > 0 and (_language.letters < {min_letters} "
        f"or _language.phrase_letters >= {min_phrase_letters})")
    return found.withColumn(lang_col, F.coalesce(lang_col, "_language.lang_pred")).select(docs.columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document from labels outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    samples = language_samples(docs.where(fold_of() != 0))
    return with_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", F.coalesce(fold_of() == 0, F.lit(False)).alias("held_out"), "language.*")
