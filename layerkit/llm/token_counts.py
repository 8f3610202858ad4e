"""Token counts of texts by the best split into vocabulary pieces, without building the tokens.

A unigram tokenizer splits a text into the pieces with the highest total
score. An Aho-Corasick automaton finds all vocabulary pieces in one scan, and
dynamic programming over positions keeps the best score and its number of
pieces. No piece spans the start of a word, so words are solved one by one and
frequent words are solved once.

Ties follow the tokenizer: pieces that end at the same place are tried from
the earliest start on, and a later one must score higher. A character without
a piece costs ten more than the worst piece and becomes its UTF-8 bytes.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from layerkit.llm.vocabularies import vocabulary_file
from layerkit.llm.word_cache import WordCache, split_words, with_column_by_blocks
from layerkit.llm.worker_models import held_model
from layerkit.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of the best-scoring split over a vocabulary of (piece, score)."""

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.words = WordCache(lambda words: map(self.count_word, words))

    def count_word(self, word: str) -> int:
        """Pieces in the best split of one word."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for end, piece in self.automaton.iter(word):
                ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, c in enumerate(word):
            best, count = float("-inf"), 0
            for length, score in ending[end]:
                total = scores[end + 1 - length] + score
                if total > best:
                    best, count = total, counts[end + 1 - length] + 1
            if c not in self.single and scores[end] + self.unknown > best:
                best, count = scores[end] + self.unknown, counts[end] + len(c.encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, texts: pa.Array) -> pa.Array:
        """Pieces of each text; none for a null or empty text."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        words, numbers, offsets = split_words(pc.replace_substring_regex(texts, "^ ", ""))
        counts = np.array(self.words.look_up([SPACE + w for w in words]), dtype=np.int64)
        ends = np.concatenate(([0], np.cumsum(counts[numbers])))
        return pc.if_else(pc.equal(texts, ""), 0, pa.array(np.diff(ends[offsets])))


def stored_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces and scores of a stored sentence-piece vocabulary."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def counter_at(path: str) -> PieceCounter:
    """A counter over the pieces stored at ``path``, held by the Python worker."""
    return held_model(("piece counter", path), lambda: PieceCounter(stored_pieces(path)))


def with_token_count(docs: DataFrame, path: str, text_col: str = "text", name: str = "n_tokens",
                     keep_text: bool = True) -> DataFrame:
    """Add the number of tokens of each text, 0 for null and empty texts.

    ``path`` names the vocabulary file on every executor.
    """
    return with_column_by_blocks(docs, text_col, name, T.LongType(), lambda texts: counter_at(path).count(texts),
                                 keep_text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return with_token_count(docs, vocabulary_file("piece_bpe_32k.model", tokenizer_dir), keep_text=False)
