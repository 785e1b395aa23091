"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, written as Parquet in
between, so a failed stage restarts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import contamination, fingerprints, jobs, languages, lines, packing
from tessera.llm.texts import store
from tessera.sources.tables import read_table

#: Least cosine with a language's prototype; ordinary prose of 20 words has 0.3 or more.
MIN_LANGUAGE_SCORE = 0.05


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents are in."""
    return languages.keep_languages(docs, languages.learn_languages(docs), MIN_LANGUAGE_SCORE)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return lines.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return fingerprints.keep_one_of_each_group(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, cut and placed in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", first_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
