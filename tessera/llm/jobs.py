"""Corpus jobs over a folder of Parquet tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, contexttree, fingerprints, languages, licenses, lines, packing, quality, tokenfiles, urls
from tessera.llm.texts import id_remainder
from tessera.session import new_path
from tessera.sources.tables import read_table

#: Shingle words and greatest bit distance of near-duplicate documents.
SHINGLE_WORDS, MAX_BITS = 4, 4
VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"
#: Id that ends every document in the token files.
FILE_END_ID = 2
SITE_RULES = (
    urls.SiteRule("org/", True),
    urls.SiteRule("example.org/es/", False),
    urls.SiteRule("example.org/en/1", False),
    urls.SiteRule("com/fr/", True),
    urls.SiteRule("com/de/", False),
)


def tokenizer_file(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = languages.learn_languages(docs.where(~held_out))
    return languages.detect_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return fingerprints.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with its place and edits."""
    return contamination.contaminated_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and word-frequency scores of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    return contexttree.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = quality.judge_quality(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return urls.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digest of every document once lines of earlier documents are gone."""
    kept = lines.drop_repeated_lines(read_table(spark, folder, "documents"), counts=True)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and their places in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary files and report what the files hold for each."""
    files = new_path(spark, "token-files")
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), files, FILE_END_ID)
    return tokenfiles.read_token_files(spark, files)
