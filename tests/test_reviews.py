import collections
import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, multiset
from tessera.operators import pages, reviews
from tessera.plans import reviews as plans

ORACLES = [
    (plans.filter_review_fields, plans.REVIEW_FIELDS_SQL),
    (plans.review_word_count, plans.REVIEW_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_review_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001).execute(sql).fetchall())


def test_trailing_empty_fields(spark):
    lines = spark.createDataFrame([("a\tb\tc\t",), ("a\tb\t\t1",), ("a\tb\tc\td\te",)], "line string")
    assert [tuple(r) for r in reviews.filter_field_count(lines).collect()] == [("a", "b", "", "1")]


def _is_han(ch):
    return "CJK" in unicodedata.name(ch, "")


def _py_tokens(text):
    """Plain-Python statement of the tokenising rule."""
    out, run, kind = [], "", None
    def flush():
        if not run:
            return
        if kind == "han":
            out.extend([run] if len(run) == 1 else [run[i:i + 2] for i in range(len(run) - 1)])
        else:
            out.append(run.lower())
    for ch in text:
        k = "han" if _is_han(ch) else ("word" if ch.isalnum() else None)
        if k != kind:
            flush()
            run, kind = "", k
        if k:
            run += ch
    flush()
    return out


@pytest.mark.parametrize("text", ["Hello, World! x2", "好看影天城", "AB好看cd", "单", "  ", "Ünïcode naïve 中文字 end."])
def test_tokens_match_rule(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(reviews.tokenize(F.col("t"))).first()[0] == _py_tokens(text)


def test_tokens_on_table_match_rule(spark, sf001):
    rows = plans._reviews(spark, sf001).filter(F.col("label").isin("0", "1")).select(
        "text", reviews.tokenize(F.col("text")).alias("t")).collect()
    for r in rows:
        assert r.t == _py_tokens(r.text)


def test_tfidf_brute_force(spark):
    rows = [("1", 1.0, ["a", "b", "a"]), ("2", 0.0, ["b"]), ("2", 0.0, ["b"]), ("3", 1.0, [])]
    df = spark.createDataFrame(rows, "review_id string, label double, tokens array<string>")
    got = multiset((r.review_id, r.term, r.tf, round(r.idf, 9), round(r.weight, 9)) for r in reviews.tfidf(df).collect())
    n = len(rows)
    dfc = collections.Counter(t for _, _, toks in rows for t in set(toks))
    exp = []
    for rid, _, toks in rows:
        for t, c in collections.Counter(toks).items():
            idf = math.log((n + 1) / (dfc[t] + 1))
            exp.append((rid, t, float(c), round(idf, 9), round(c * idf, 9)))
    assert got == multiset(exp)


PAGE = ('<html><head><title>A &amp; B</title></head><body><h1><span id="movieTitle"> A\n &amp; B </span></h1>'
        '<div class="article"><div id="info">x <br/> y</div><strong id="rating_num" class="ll">7.1</strong>'
        '<div id="comments-section">'
        '<div class="comment-item"><span class="comment-info"><a>u1</a></span><span class="comment-time">2025-01-01</span><p>first</p><p>second</p></div>'
        '<div class="comment-item"><span class="comment-info">u2</span></div>'
        '<div class="comment-item"><span class="comment-info">u3</span><p>cut')


def test_page_fields_and_cut_comments():
    f = pages.page_fields(PAGE)
    assert f == {"title": "A & B", "movie_title": "A & B", "info": "x y", "rating_num": "7.1"}
    c = pages.page_comments(PAGE)
    assert c == [{"info": "u1", "time": "2025-01-01", "text": "first"}, {"info": "u2", "time": None, "text": None}]


def test_unclosed_title_and_no_section():
    assert pages.page_fields("<html><title>never closed")["title"] is None
    assert pages.page_comments("<div class='comment-item'>x</div>") == []


def test_page_jobs_on_table(spark, sf001):
    f = plans.extract_page_fields(spark, sf001)
    assert f.count() == spark.read.parquet(f"{sf001}/review_pages.parquet").count()
    c = plans.extract_page_comments(spark, sf001)
    assert c.groupBy("page_id", "pos").count().filter("count > 1").count() == 0


def test_sentiment_beats_majority(spark, sf001):
    out = plans.sentiment_model(spark, sf001)
    n = out.count()
    majority = out.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert out.first().accuracy > majority and out.first().accuracy >= 0.75


def test_comment_labels_depend_on_their_tokens_alone(spark):
    from tessera.ml import sentiment

    words = {1.0: "bright warm fine", 0.0: "dull cold poor"}
    rows = spark.createDataFrame([(str(i), float(i % 2), words[i % 2].split()) for i in range(60)],
                                 "review_id string, label double, tokens array<string>")
    model, _ = sentiment.train_and_score(rows)
    comments = spark.createDataFrame([("Warm, BRIGHT!",), ("bright warm",), ("cold... dull",), ("?",), (None,)], "text string")
    got = sentiment.label_texts(model, comments.select(reviews.tokenize(F.col("text")).alias("tokens"))).collect()
    assert [r.prediction for r in got] == [1.0, 1.0, 0.0, None, None]
