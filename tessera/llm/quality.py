"""Rule-based text quality in one projection of built-in functions.

A table of thresholds over named measures is compiled into boolean columns; a
document is kept when it breaks no rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import BLANKS, lower_ascii

_BLANK = r"[\x20\x09-\x0D]"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the be to of and that have with is in for it on as are was "
              "le la les de des et en un une que qui du est pour dans "
              "der die das und den von zu mit sich ist ein eine nicht "
              "el los las y del por con una se para al").split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``, both included; None sets no bound."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Lengths, symbols, stop words and lines of ordinary prose.
RULES = (
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.05, None),
    Rule("upper_share", None, 0.5),
    Rule("dup_line_share", None, 0.5),
)


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _BLANK + "+", -1))


def _repeated_window_words(words: Column, windows: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # a window is repeated when a neighbour in hash order is equal
    shifted = F.arrays_zip(
        ordered.alias("own"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered).alias("before"),
        F.concat(F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))),
                 F.array(F.lit(None).cast("struct<h:bigint,i:int>"))).alias("after"))
    same = F.filter(shifted, lambda x: x["own"].isNotNull() & (
        x["own"]["h"].eqNullSafe(x["before"]["h"]) | x["own"]["h"].eqNullSafe(x["after"]["h"])))
    starts = F.sort_array(F.transform(same, lambda x: x["own"]["i"]))
    state = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts, state,
        lambda s, i: F.struct((s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")),
        lambda s: s["words"])


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("__words", _words(content))
    words = F.col("__words")
    # sequences of 8 words, each as one hash of its words
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    lines = F.filter(F.split(content, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    docs = docs.withColumns({"__windows": windows, "__lines": lines})
    n_words = F.size(words).cast("long")
    windows = F.col("__windows")
    docs = docs.withColumns({
        "n_words": n_words,
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                                 _repeated_window_words(words, windows)).otherwise(F.lit(0)).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: lower_ascii(w).isin(STOP_WORDS))).cast("long"),
        "n_upper": F.regexp_count(content, F.lit(r"\p{Lu}")).cast("long"),
    }).drop("__words", "__windows", "__lines")
    per_word = F.greatest("n_words", F.lit(1))
    return docs.withColumns({
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_share": F.col("n_stop_words") / per_word,
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def passes(rule: Rule) -> Column:
    """The rule as a boolean expression over the measures."""
    value, tests = F.col(rule.measure), []
    if rule.low is not None:
        tests.append(value >= rule.low)
    if rule.high is not None:
        tests.append(value <= rule.high)
    return tests[0] & tests[1] if len(tests) == 2 else tests[0] if tests else F.lit(True)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                  max_repeat_percent: int = 30) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``broken`` and ``kept`` for every document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of them in repeated windows.  ``broken`` names the
    measures out of bounds.  Null and empty texts fail for want of words.
    """
    measured = measure_texts(docs.select("doc_id", "text"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(~passes(r), F.lit(r.measure)) for r in rules])) if rules \
        else F.array().cast("array<string>")
    return measured.withColumns({"base_failed": failed, "broken": broken}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop("text")
