"""Review jobs over ``review_lines`` and ``review_pages``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import sentiment
from tessera.operators import pages, reviews
from tessera.operators.relational import attach_totals
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return reviews.filter_field_count(read_table(spark, base, "review_lines"))


def filter_review_fields(spark: SparkSession, base: str) -> DataFrame:
    """Review lines with exactly four tab-separated fields."""
    return _reviews(spark, base)


def review_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Counts of blank-separated words over review texts, most frequent first."""
    return reviews.review_word_count(_reviews(spark, base))


def tokenize_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case word tokens, with two-character tokens for Han text."""
    return reviews.tokenize_reviews(_reviews(spark, base))


def tfidf_features(spark: SparkSession, base: str) -> DataFrame:
    """tf, idf and weight per review and distinct term (idf over all rows)."""
    return reviews.tfidf(reviews.tokenize_reviews(_reviews(spark, base)))


def sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes on hashed TF-IDF, 70/30 split; test predictions with accuracy."""
    _, predicted = sentiment.train_and_score(reviews.tokenize_reviews(_reviews(spark, base)))
    out = attach_totals(predicted, sentiment.accuracy(predicted)).cache()
    first = out.select("accuracy").first()
    log.info("test accuracy: %s", None if first is None else first[0])
    return out


def comment_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Every comment on the stored pages, labelled by the model learned from the reviews."""
    model, predicted = sentiment.train_and_score(reviews.tokenize_reviews(_reviews(spark, base)))
    comments = extract_page_comments(spark, base).select(
        "page_id", "pos", reviews.tokenize(F.col("text")).alias("tokens"))
    labelled = attach_totals(sentiment.label_texts(model, comments), sentiment.accuracy(predicted))
    return labelled.withColumn("tokens", F.size("tokens"))


def extract_page_fields(spark: SparkSession, base: str) -> DataFrame:
    """Title, movie title, info and rating number of every stored page."""
    return pages.extract_page_fields(read_table(spark, base, "review_pages"))


def extract_page_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comment blocks of every stored page."""
    return pages.extract_page_comments(read_table(spark, base, "review_pages"))


REVIEW_FIELDS_SQL = r"""
WITH t AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM review_lines)
SELECT f[1] AS review_id, f[2] AS movie_id, f[3] AS text, f[4] AS label FROM t WHERE len(f) = 4
"""

REVIEW_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM ({REVIEW_FIELDS_SQL}))
GROUP BY word
"""
