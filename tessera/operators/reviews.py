"""Review text: field filtering, word counts, tokens and TF-IDF weights.

Tokenising is a regular expression plus array functions, all JVM-side:
runs of letters and digits (other than Han) become lower-case words, and
runs of Han characters become overlapping two-character tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import word_count

REVIEW_FIELDS = ("review_id", "movie_id", "text", "label")
# A word: a run of letters/digits that are not Han; or a run of Han characters.
TOKEN_RUN = r"([\p{L}\p{N}&&[^\p{IsHan}]]+|\p{IsHan}+)"
HAN_RUN = r"^\p{IsHan}+$"


def filter_field_count(lines: DataFrame, col: str = "line", n: int = 4, sep: str = "\t",
                       names=REVIEW_FIELDS) -> DataFrame:
    """Lines with exactly ``n`` fields once trailing empty fields are dropped."""
    trimmed = F.regexp_replace(F.col(col), f"{sep}+$", "")
    parts = F.split(trimmed, sep, -1)
    kept = lines.select(parts.alias("_p")).filter(F.size("_p") == n)
    return kept.select(*[F.get("_p", i).alias(names[i]) for i in range(n)])


def review_word_count(reviews: DataFrame, col: str = "text") -> DataFrame:
    """Counts of pieces split on every single blank, most frequent first."""
    return word_count(reviews, col, " ")


def tokenize(text):
    """Token array of a text column (see module notes)."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_RUN), 1)
    per_run = F.transform(runs, lambda r: F.when(
        r.rlike(HAN_RUN),
        F.when(F.length(r) == 1, F.array(r)).otherwise(
            F.transform(F.sequence(F.lit(1), F.length(r) - 1), lambda i: F.substring(r, i, 2))),
    ).otherwise(F.array(F.lower(r))))
    return F.flatten(per_run)


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Rows labelled ``0`` or ``1`` with their token arrays."""
    kept = reviews.filter(F.col("label").isin("0", "1"))
    return kept.select("review_id", F.col("label").cast("double").alias("label"),
                       tokenize(F.col("text")).alias("tokens"))


def tfidf(rows: DataFrame, tokens: str = "tokens", keep=("review_id",)) -> DataFrame:
    """Term weights per row and distinct term: tf, ``ln((N+1)/(df+1))`` and tf·idf.

    Identical rows are collapsed first with a copy count, so repeated
    reviews cost one pass; ``N`` and ``df`` count copies.  Per-row term
    counts and per-term document counts are grouped aggregations, and the
    document counts join back on the term (adaptive execution splits a hot
    term's partition).
    """
    rid = F.sha2(F.to_json(F.struct(*keep, tokens)), 256)
    distinct = rows.groupBy(rid.alias("_rid"), *keep, F.col(tokens)).agg(F.count(F.lit(1)).alias("_copies"))
    terms = distinct.select("_rid", *keep, "_copies", F.explode(tokens).alias("term"))
    tf = terms.groupBy("_rid", *keep, "_copies", "term").agg(F.count(F.lit(1)).cast("double").alias("tf"))
    df = tf.groupBy("term").agg(F.sum("_copies").alias("_df"))
    n = distinct.agg(F.sum("_copies").alias("_n"))
    from tessera.operators.relational import attach_totals

    w = attach_totals(tf.join(df, "term"), n)
    idf = F.log((F.col("_n") + 1) / (F.col("_df") + 1))
    out = w.select(*keep, "term", "tf", idf.alias("idf"), "_copies")
    out = out.withColumn("weight", F.col("tf") * F.col("idf"))
    return out.select(*keep, "term", "tf", "idf", "weight", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_k")).drop("_k")
