"""The operators of this package applied to whole stored tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. Tokenizer files come from the folder in the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.languages import identify_languages, train_languages
from tasador.llm.lines import dedup_lines
from tasador.llm.mixing import mix_sources
from tasador.llm.packing import pack_documents
from tasador.llm.pages import extract_articles
from tasador.llm.scoring import score_texts
from tasador.llm.simhash import simhash_groups
from tasador.llm.substrings import remove_repeated_strings
from tasador.llm.topk import top_k
from tasador.llm.vectors import near_vectors
from tasador.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def fold(doc_id: str, folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 for each document, the same in every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir(), SEQUENCE_TOKENS)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ by two bits or fewer."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that a fifth of them had no part in."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(fold("doc_id", 5) != 0), tokenizer_dir())
    return identify_languages(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, by a model that a seventh of them had no part in."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of four words or more, in whole lines, that stand earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "lines_removed", "runs_removed", "text")


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"), 100).drop("kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix of sources weighted 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("copies")
