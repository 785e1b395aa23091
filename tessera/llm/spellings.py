"""Spelling variants: rare words that are one letter away from a much more frequent one.

Two words are near if one inserted, deleted or replaced letter makes them equal.  To
find such pairs, the shorter word gives its first and its last half, two chunks that
do not overlap, and the longer one all its pieces of that length with their places.
One edit spares one of the two chunks and moves it by one place at most, so near words
share a chunk within one place.  Where many words share a chunk, they are joined by the
chunk together with what is left of the word without one letter.  Every pair found is
then verified.

Every table here grows with the vocabulary, and the files are far smaller than the rows
made of them.  The joins therefore ask for a merge: by the files' size Spark would
collect tables of many hundred MB on its driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import lower_ascii, store

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Chunks that more words share than this are joined together with the rest of the word.
COMMON_CHUNK = 16
#: A form's frequency at least doubles with each step, so no chain is longer than a 64-bit count's digits.
_JUMPS = 6


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters in ``text``, with A-Z lower-cased, that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.select(lower_ascii(F.col("word")).alias("word")).where(F.length("word") >= min_chars).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def _without_one(text: Column) -> Column:
    """All ways to leave one letter out of ``text``."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.when(F.length(text) > 0, F.transform(places, lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))).otherwise(F.array().cast("array<string>"))


def _pieces(word: Column, chars: Column, shift: int) -> Column:
    """``chars, place, piece, rest`` for both chunk places of words of ``chars`` letters, ``shift`` places on."""
    size = F.floor(chars / 2).cast("int")

    def at(place: Column) -> Column:
        return F.struct(chars.alias("chars"), place.alias("place"), F.substring(word, place + shift + 1, size).alias("piece"), F.concat(
            F.substring(word, F.lit(1), place + shift), F.substring(word, place + shift + size + 1, F.length(word))).alias("rest"))

    return F.array(at(F.lit(0)), at(chars - size))


def near_words(words: DataFrame, common: int = COMMON_CHUNK) -> DataFrame:
    """``word, near`` with their counts ``n, near_n``: all pairs one letter apart, in both directions.

    ``words`` has distinct words of two letters or more in ``word`` and their counts in ``n``.
    """
    chars = F.length("word")
    key = F.xxhash64("chars", "place", "piece")
    chunks = words.select("word", "n", F.inline(_pieces(F.col("word"), chars, 0))).withColumn("key", key)
    # a piece of a word as long as the other stays in place; in a word one longer it may move on by one
    pieces = words.select("word", "n", F.inline(F.concat(
        _pieces(F.col("word"), chars, 0), _pieces(F.col("word"), chars - 1, 0), _pieces(F.col("word"), chars - 1, 1)))).withColumn("key", key)
    shared = chunks.groupBy("key").agg((F.count("*") > common).alias("common"))
    chunks, pieces = (
        store(side.join(shared.hint("merge"), "key"), label) for side, label in ((chunks, "word-chunks"), (pieces, "word-pieces")))

    def sides(is_common: bool) -> tuple[DataFrame, DataFrame]:
        few, many = (side.where(F.col("common") == is_common) for side in (chunks, pieces))
        if is_common:
            few = few.select("word", "n", "key", F.explode(F.concat(F.array("rest"), _without_one(F.col("rest")))).alias("left"))
            many = many.select("word", "n", "key", F.explode(_without_one(F.col("rest"))).alias("left"))
            few, many = (side.withColumn("key", F.xxhash64("key", "left")) for side in (few, many))
        return (few.select("key", F.col("word").alias("a"), F.col("n").alias("a_n")),
                many.select("key", F.col("word").alias("b"), F.col("n").alias("b_n")))

    found = [few.join(many.hint("merge"), "key").where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))).where(
        F.levenshtein("a", "b", 1) == 1) for few, many in map(sides, (False, True))]
    pairs = found[0].unionByName(found[1]).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))
    return pairs.distinct()


def group_spellings(words: DataFrame, ratio: int = 2, common: int = COMMON_CHUNK) -> DataFrame:
    """``word, n, form, form_n, n_near, root`` for every row of ``words``.

    ``form`` is the most frequent near word (of equals the first in code-point order), if
    it is at least ``ratio`` (2 or more) times as frequent as the word, else null.  ``root`` is where
    following the forms from the word ends, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = store(words.select("word", "n"), "words")
    # a word has no more near words than its letters and the alphabet allow, so these groups stay small
    best = near_words(words, common).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    forms = words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("form"))
    forms = store(forms.select("word", "n", "form.form", "form.form_n", "n_near"), "word-forms")
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(_JUMPS):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = store(links.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        links = jumped.drop("next")
        if jumped.where("next is not null").isEmpty():
            break
    return forms.join(links.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
