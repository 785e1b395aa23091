import random
from collections import Counter

import pytest

from tessera.llm import spellings


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _grouped(counts):
    """The variants found by comparing every word with every other."""
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, n, form, counts.get(form), len(near[word]), root))
    return rows


@pytest.mark.parametrize("common", [0, 2, 1000])
def test_variants_equal_those_of_comparing_all_words(spark, common):
    rng = random.Random(7)
    words = {"".join(rng.choice("abé" if rng.random() < 0.5 else "ab") for _ in range(rng.randint(2, 8))) for _ in range(250)}
    counts = {w: rng.choice([3, 4, 6, 9, 30, 200, 5000]) for w in words}
    found = spellings.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), common=common)
    columns = ["word", "n", "form", "form_n", "n_near", "root"]
    assert {tuple(r) for r in found.select(*columns).collect()} == _grouped(counts)


def test_chains_of_forms_end_at_the_root(spark):
    # each word is one letter longer and three times as frequent as the one before
    chain = [("abcdefghijklmnopqrstuvwxyz"[:k], 3 ** k) for k in range(5, 25)]
    found = spellings.group_spellings(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in found} == {chain[-1][0]}
    with pytest.raises(ValueError):
        spellings.group_spellings(spark.createDataFrame(chain, "word string, n long"), ratio=1)


def test_words_are_counted_over_whole_texts(spark):
    # made-up texts: null, empty, without letters, repeated rows, a long one, and letters of other alphabets
    rows = [None, "", "12 34!", "Größe größe GRÖßE", "Größe größe GRÖßE", "letter " * 4000 + "Words", "words wörds слово words"]
    docs = spark.createDataFrame([(t, "x") for t in rows], "text string, n string")
    expected = Counter({"größe": 4, "letter": 4000, "words": 3})
    assert {r.word: r.n for r in spellings.word_counts(docs).collect()} == expected
    none = spellings.group_spellings(spellings.word_counts(docs.limit(0)))
    assert none.collect() == []


def test_growing_word_tables_are_not_broadcast(spark):
    words = spark.createDataFrame([("walking", 9), ("walkin", 3), ("talking", 4)], "word string, n long")
    for found in (spellings.near_words(words), spellings.group_spellings(words)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
