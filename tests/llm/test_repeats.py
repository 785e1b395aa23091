import random

import numpy as np
import pytest

from tessera.llm import repeats


def _runs(words, least):
    """Every maximal periodic stretch, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start - period, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _text(rng):
    """Words from a small alphabet, mostly in repeated phrases of chance length."""
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 12))]
        words += (phrase * rng.randint(1, 9))[:rng.randint(1, 50)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_those_of_trying_all_periods(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = [_text(rng) for _ in range(rng.randint(1, 4))]
        flat, expected = [], []
        for number, text in enumerate(texts):
            expected += [(len(flat) + s, n, p) for s, n, p in _runs(text, least)]
            flat += [*map(ord, text), 1000 + number]
        found = repeats.find_runs(np.array(flat), max(map(len, texts)), least)
        assert list(map(tuple, found.tolist())) == expected


def test_nested_runs_of_a_fibonacci_word():
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    assert list(map(tuple, repeats.find_runs(np.array(b), len(b), 12).tolist())) == _runs(b, 12)


def test_collapsed_texts_keep_one_period(spark):
    # made-up texts: null, empty, blank, odd blanks, clean, one word over and over, a repeated phrase, copies
    rows = [None, "", " \n\t ", "a\x0bb\x0c c\x1cd ", "one two three", "la " * 5000,
            "start " + "buy now here " * 6 + "buy end", "x y " * 6, "x y " * 6]
    docs = spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(rows)],
                                 "doc_id long, text string, runs string, `n words` string")
    found = repeats.collapse_runs(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["", "", "", "a b c\x1cd", "one two three", "la", "start buy now here end", "x y", "x y"]
    assert [[tuple(x) for x in r.runs] for r in found[4:]] == [[], [(0, 5000, 1)], [(1, 19, 3)], [(0, 12, 2)], [(0, 12, 2)]]
    assert [r.n_words for r in found] == [0, 0, 0, 3, 3, 5000, 21, 12, 12]
    assert {r["n words"] for r in found} == {"kept"}
    assert repeats.collapse_runs(docs.limit(0)).collect() == []
