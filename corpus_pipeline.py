"""Turns the ``documents`` table into packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the stored tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.languages import UNDETERMINED, identify_languages, train_languages
from tasador.llm.lines import dedup_lines
from tasador.llm.mixing import mix_sources
from tasador.llm.packing import pack_documents
from tasador.llm.queries import SEQUENCE_TOKENS, tokenizer_dir
from tasador.llm.scratch import Scratch
from tasador.llm.simhash import simhash_groups
from tasador.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters and undecided ones go."""
    found = identify_languages(docs, train_languages(docs, tokenizer_dir()))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5))
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand earlier; those that had nothing else but white space go."""
    kept = dedup_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    first = simhash_groups(docs, shingle=3, max_bits=2).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, none to three times."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(taken.select("doc_id"), "doc_id").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the documents stands in the training sequences."""
    return pack_documents(docs, tokenizer_dir(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on what the one before it wrote."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.put(stage(spark, docs, data_dir), name)
    return docs
