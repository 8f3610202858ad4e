"""Token ids of a corpus in Parquet files that can be read in parts.

One row holds a document: its id, its place in the corpus and the list of its
token ids. Ids repeat a lot, so the list column is dictionary-encoded with two
bytes or less an id; the sorted metadata columns are delta-encoded. Small row
groups and page indexes let a reader fetch a range of documents, or only the
metadata, without touching other tokens.

Documents are range-partitioned and sorted by id. Each file knows its number
and each row its offset within the file, so the offset in the whole corpus
follows from one total per file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from layerkit.llm.vocabularies import vocabulary_file
from layerkit.llm.word_cache import WordCache, join_lists, join_runs, numbered_words, row_blocks, with_column_by_blocks
from layerkit.llm.worker_models import held_model
from layerkit.sources.tables import read_table
from layerkit.workspace import new_run_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2000
LAYOUT = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#file_offset": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
# A space followed by white space or the end: there a split at each space could part what the tokenizer joins.
_RUN_OF_SPACES = (r" ([\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)")


# Where byte-level tokenizers cut a text before they merge bytes.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# UTF-8 has no byte 255, so it can stand between pieces.
_PIECE_END = b"\xff".decode("utf-8", "surrogateescape")


def _byte_letters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies, and a space for the end of a piece."""
    shown = np.array([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
    letters = np.zeros(256, dtype="<u2")
    letters[shown] = shown
    letters[letters == 0] = 256 + np.arange(256 - len(shown))
    letters[0xFF] = 0x20
    return letters


class SpacedTokenizer:
    """Encode texts with a stored byte-level tokenizer, each distinct piece of a word once.

    Such a tokenizer starts a new piece at every single space, so a text can be
    encoded word by word. Distinct words are cut into pieces as the tokenizer
    does, and its model merges the bytes of pieces that are new. Texts with runs
    of white space or special tokens are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(names.values()) + 1, dtype=np.int64)
        for name, i in names.items():
            self.n_bytes[i] = len(name)
        self.letters = _byte_letters()
        self.pieces = WordCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Encode pieces as one text in the letters of the vocabulary and cut the ids at the pieces' ends."""
        joined = np.frombuffer("".join(p + _PIECE_END for p in pieces).encode("utf-8", "surrogateescape"), dtype=np.uint8)
        text = self.letters[joined].tobytes().decode("utf-16-le")
        ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)
        ends = np.flatnonzero(joined == 0xFF) - np.arange(len(pieces))
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, "left") + 1
        data, start = ids.tobytes(), 0
        for cut in (4 * cuts).tolist():
            yield data[start:cut]
            start = cut

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Token ids of words that each follow a space."""
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()
        pieces = _PIECES.findall(" " + text) if len(words) else []
        distinct = list(dict.fromkeys(pieces))
        numbers = np.fromiter(map(dict(zip(distinct, range(len(distinct)))).__getitem__, pieces), np.int64, len(pieces))
        piece_ends = np.cumsum(pc.binary_length(pa.array(distinct, pa.string())).to_numpy()[numbers], dtype=np.int64)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy() + 1, dtype=np.int64)
        offsets = np.append(0, np.searchsorted(piece_ends, word_ends) + 1)
        return join_lists(self.pieces.look_up(distinct), numbers, offsets)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Token ids of each text, followed by ``end_id``."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _RUN_OF_SPACES)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        words, numbers, offsets = numbered_words(pc.if_else(whole, "", texts))
        starts = pc.if_else(whole, texts, words.take(pa.array(numbers[offsets[:-1]]))).to_pylist()
        numbers = numbers.astype(np.int64)
        numbers[offsets[:-1]] = len(words) + np.arange(len(texts))
        after_space = np.bincount(numbers, minlength=len(words))[: len(words)] > 0
        known = self._encode_words(words.filter(pa.array(after_space)))
        first = [e.ids for e in self.tokenizer.encode_batch_fast(starts, add_special_tokens=False)]
        sizes = np.zeros(len(words) + len(texts) + 1, dtype=np.int64)
        sizes[: len(words)][after_space] = np.diff(known.offsets.to_numpy())
        sizes[len(words) :] = [*map(len, first), 1]
        flat = np.concatenate([known.values.to_numpy(), *(np.array(ids, dtype=np.int32) for ids in first), np.array([end_id], dtype=np.int32)])
        numbers = np.insert(numbers, offsets[1:], len(sizes) - 1)
        return join_runs(flat, sizes, numbers, offsets + np.arange(len(offsets)))


def tokenizer_at(path: str) -> SpacedTokenizer:
    """The tokenizer stored at ``path``, held by the Python worker."""
    return held_model(("spaced tokenizer", path), lambda: SpacedTokenizer(path))


def write_token_files(docs: DataFrame, tokenizer_path: str, out_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode all texts and write them in ascending id order.

    Every document ends with ``end_id``, also one with a null or empty text.
    Null ids come first; rows with equal ids stay next to each other.
    Columns: ``doc_id``, ``file_number``, ``file_offset``, ``n_tokens``, ``ids``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start, end in row_blocks(batch.column(1)):
                ids = tokenizer_at(tokenizer_path).encode(batch.column(1).slice(start, end - start), end_id)
                ends = ids.offsets.to_numpy().astype(np.int64)
                columns = [batch.column(0).slice(start, end - start), pa.array(total + ends[:-1]), pa.array(np.diff(ends)), ids]
                total += int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file_offset", "n_tokens", "ids"])

    tokens = ordered.mapInArrow(encode, f"doc_id {id_type}, file_offset long, n_tokens long, ids array<int>")
    numbered = tokens.select("doc_id", F.spark_partition_id().alias("file_number"), "file_offset", "n_tokens", "ids")
    numbered.write.options(**LAYOUT).parquet(out_path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back, with each document's ``start`` in the whole corpus.

    Filters on ``doc_id`` skip row groups and pages, and a query that leaves out
    ``ids`` reads only metadata.
    """
    files = spark.read.parquet(path)
    ends = files.groupBy("file_number").agg(F.max(F.col("file_offset") + F.col("n_tokens")).alias("size")).collect()
    starts, total = [], 0
    for file in sorted(ends):
        starts.append((file.file_number, total))
        total += file.size
    first = spark.createDataFrame(starts, "file_number int, file_start long")
    return files.join(F.broadcast(first), "file_number").select(
        "doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "n_tokens", "ids")


def with_ids_crc32(files: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Add the unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    def checksums(lists: pa.ListArray) -> pa.Array:
        data = memoryview(lists.values.to_numpy().astype("<u4").tobytes())
        ends = (4 * lists.offsets.to_numpy()).tolist()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return with_column_by_blocks(files, "ids", name, T.LongType(), checksums, keep_source=False)


def stored_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and return place, size and checksum of each."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), vocabulary_file("byte_bpe_50k.json", tokenizer_dir), path)
    return with_ids_crc32(read_token_files(spark, path))
