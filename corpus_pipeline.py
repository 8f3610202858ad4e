"""A corpus pipeline: from raw documents to token ids of clean, distinct texts.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
stored and read again as the next stage's documents. All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerkit.llm.bpe_automaton import with_tokens
from layerkit.llm.decontamination import drop_contaminated
from layerkit.llm.language_id import keep_known_languages
from layerkit.llm.near_duplicates import drop_near_duplicates
from layerkit.llm.secret_scan import mask_secrets
from layerkit.llm.storage import saved
from layerkit.llm.vocabularies import vocabulary_file
from layerkit.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text in any known language."""
    return keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts; the tokenizer's folder is named by ``TOKENIZER_DIR``."""
    texts = docs.select("doc_id", "lang", "source", "text")
    return with_tokens(texts, vocabulary_file("word_bpe_49k.json"), keep_text=False)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmarks", free_of_benchmarks),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
