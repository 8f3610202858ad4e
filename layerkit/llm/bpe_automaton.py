"""Byte-pair encoding with a deterministic automaton over tokens.

The automaton starts with one state and an arc for every single symbol, which
allows any sequence. Each merge ``u v -> uv``, in order, is one gadget: the
state behind ``u`` loses its arc ``v``, and every state with an arc ``u`` gains
an arc ``uv`` to where ``v`` led. In the end each word has exactly one path,
and its arc labels are the tokens that merging step by step would give.

All arcs into a state carry the same token, so a state is named by its token.
The whole arc table would have billions of entries; the gadgets are kept
instead, and an arc is worked out from them when a word first needs it.
A word is encoded from left to right: one scan finds the tokens that it spells,
and those with an arc from the state before them are followed. Decoding emits labels.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from layerkit.llm.vocabularies import vocabulary_file
from layerkit.llm.word_cache import WordCache, join_lists, split_words, with_column_by_blocks
from layerkit.llm.worker_models import held_model
from layerkit.sources.tables import read_table

LARGEST_ARC_TABLE = 400_000
# Stands for the end of a word; no stored tokenizer has it among its symbols.
WORD_END = "\0"
# How the stored tokenizer splits lower-case ASCII text; printable symbols stand for themselves.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[!-/:-@\[-`{-~]+")


class MergeAutomaton:
    """The token automaton of a vocabulary and its ordered merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.word_end = WORD_END if word_end else ""
        self.matcher = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token and token != word_end:
                spelling = token.removesuffix(word_end) + WORD_END if word_end and token.endswith(word_end) else token
                self.matcher.add_word(spelling, (len(spelling), i))
        if vocabulary:
            self.matcher.make_automaton()
        self.cut: dict[int, dict[int, int]] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.halves: dict[int, tuple[int, int, int]] = {}
        for step, (left, right) in enumerate(merges):
            self._add_gadget(step, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.arcs: dict[int, bool] = {}

    def _add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        self.cut.setdefault(left, {}).setdefault(right, step)
        self.halves.setdefault(merged, (left, right, step))

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` as it grew, each with the step that ended it."""
        found = self.edges[side].get(token)
        if found is None:
            found = [(token, math.inf)]
            if token in self.halves:
                halves = self.halves[token]
                inner = self._edge(halves[side], side)
                found += [(halves[side], halves[2]), *inner[1:]]
            self.edges[side][token] = found
        return found

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in the state behind token ``state``.

        It may not if some gadget cut an arc between tokens that stood on both
        sides of the boundary at that step. Of equal merges that overlap, the
        one further left comes first.
        """
        for a, left_until in self._edge(state, 1):
            cuts = self.cut.get(a)
            if cuts:
                for b, right_until in self._edge(token, 0):
                    step = cuts.get(b)
                    if step is not None and step < left_until and step <= right_until:
                        return False
        return True

    def encode(self, symbols: str) -> list[int]:
        """The tokens on the one path that spells ``symbols``, each of which must be in the vocabulary."""
        if not symbols:
            return []
        arcs, symbols = self.arcs, symbols + self.word_end
        n = len(symbols)
        last, start = [-1] * (n + 1), [0] * (n + 1)
        for at, (length, token) in self.matcher.iter(symbols):
            end = at + 1
            if last[end] >= 0:
                continue
            begin = end - length
            if begin:
                pair = last[begin] << 32 | token
                allowed = arcs.get(pair)
                if allowed is None:
                    if len(arcs) >= LARGEST_ARC_TABLE:
                        arcs.clear()
                    allowed = arcs[pair] = self.has_arc(last[begin], token)
                if not allowed:
                    continue
            last[end], start[end] = token, begin
        tokens, at = [], n
        while at:
            tokens.append(last[at])
            at = start[at]
        return tokens[::-1]


class WordTokenizer:
    """Encode texts as a stored tokenizer does whose words never span white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special = {t: array("i", [i]).tobytes() for t, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: t for t, i in (model["vocab"] | special).items()}
        self.labels = pa.array([names.get(i) for i in range(max(names) + 1)])
        self.words = WordCache(self._encode_words)
        self.pieces = WordCache(lambda pieces: (array("i", self.automaton.encode(p)).tobytes() for p in pieces))

    def _split(self, word: str) -> list[str]:
        """The pieces of a word that are encoded apart, spelled in the vocabulary's symbols."""
        if word.isascii() and word.isprintable():
            return ASCII_PIECES.findall(word.lower())
        plain = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        special = self.special
        split = [[p for part in self.special_pattern.split(word) if part
                  for p in ([part] if part in special else self._split(part))] if "<" in word else self._split(word)
                 for word in words]
        distinct = list({p for pieces in split for p in pieces if p not in special})
        found = dict(zip(distinct, self.pieces.look_up(distinct)))
        for pieces in split:
            yield b"".join([special[p] if p in special else found[p] for p in pieces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for a null or empty text."""
        words, numbers, offsets = split_words(pc.replace_substring(texts, "\n", " "))
        return join_lists(self.words.look_up(words), numbers, offsets)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The labels of all tokens of each list, special ones included, joined by spaces; null for null."""
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, self.labels.take(lists.values), mask=lists.is_null()
                                                       if lists.null_count else None), " ")


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer stored at ``path``, held by the Python worker."""
    return held_model(("word tokenizer", path), lambda: WordTokenizer(path))


def with_tokens(docs: DataFrame, path: str, text_col: str = "text", name: str = "ids",
                keep_text: bool = True) -> DataFrame:
    """Add the token ids of each text, an empty list for a null text.

    ``path`` names the tokenizer's JSON file on every executor.
    """
    return with_column_by_blocks(docs, text_col, name, T.ArrayType(T.IntegerType()),
                                 lambda texts: tokenizer_at(path).encode(texts), keep_text)


def with_decoded(docs: DataFrame, path: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the decoded text of a column of token ids, null for null."""
    return with_column_by_blocks(docs, ids_col, name, T.StringType(), lambda ids: tokenizer_at(path).decode(ids))


def with_round_trip(docs: DataFrame, path: str, text_col: str = "text", name: str = "tokens",
                    keep_text: bool = True) -> DataFrame:
    """Add a struct of the token ids of each text (``ids``) and the text decoded from them (``decoded``).

    Both are made in one pass, so a task needs one Python worker and one copy of the tokenizer.
    """
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def there_and_back(texts: pa.Array) -> pa.StructArray:
        tokenizer = tokenizer_at(path)
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "decoded"])

    return with_column_by_blocks(docs, text_col, name, kind, there_and_back, keep_text)


def document_round_trips(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    tokens = with_round_trip(read_table(spark, base_dir, "documents").select("doc_id", "text"), path, keep_text=False)
    return tokens.select("doc_id", "tokens.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
