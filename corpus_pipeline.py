"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Its result is written
to the cluster's shared folder and read again, so a lost executor costs no more than
the stage at work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import benchmarks, languages, near_copies, packing, suffixes
from carepulse.llm.scratch import stored
from carepulse.llm.sieves import without
from carepulse.llm.text import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without text or letters go."""
    return languages.keep_identified(docs, languages.language_profiles(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares four fifths of its five-word shingles."""
    groups = near_copies.near_copy_groups(docs, near_copies.Similarity(5, 80, 100))
    return without(docs, stored(groups.where("doc_id != component_id").select("doc_id"), "copies"))


def first_of_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of long strings; those that held nothing else go."""
    return suffixes.without_later_copies(docs).withColumn("n_chars", F.char_length("text")).select(docs.columns)


def free_of_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark items make up less than one word in twenty, without longer passages of them."""
    kept = benchmarks.without_test_items(docs, read_table(spark, data_dir, "benchmark"))
    return kept.withColumn("n_chars", F.char_length("text")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near_copies", one_of_near_copies),
    ("repeated_strings", first_of_repeated_strings),
    ("test_items", free_of_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
