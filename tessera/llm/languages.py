"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Rotating the vector marks the
letter's place, and the product of three rotated vectors stands for a letter
trigram.  The sum over all trigrams of a text is its profile; the sum over all
texts of a language is that language's prototype.  A text gets the language
whose prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import map_texts, text_slices

DIMENSIONS = 1024
UNDETERMINED = "und"
_BLANK = 32
_STEP = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Language names in ascending order and one unit prototype for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@functools.cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@functools.cache
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The letter's own +1/-1 vector; it depends on the code point alone."""
    return (np.random.default_rng([dimensions, code]).integers(0, 2, dimensions) * 2 - 1).astype(np.int8)


def profiles(texts: list[str | None], rows: np.ndarray, size: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Sum the trigram vectors of ``texts[i]`` into row ``rows[i]`` of a (size, dimensions) array."""
    out = np.zeros((size, dimensions), np.float32)
    parts = [f" {t.lower()} " if t else " " for t in texts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letter_table()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    chars = np.where(letter, codes, _BLANK)[keep]
    owner = np.repeat(rows, np.fromiter(map(len, parts), np.int64, len(parts)))[keep]
    inner = chars[1:-1] != _BLANK
    if not inner.any():
        return out
    seen = np.zeros(0x110000, bool)
    seen[chars] = True
    letters = np.flatnonzero(seen)
    rank = np.zeros(0x110000, np.int64)
    n = len(letters)
    rank[letters] = np.arange(n)
    place = rank[chars]
    grams = ((place[:-2] * n + place[1:-1]) * n + place[2:])[inner]
    owner = owner[1:-1][inner]
    if n ** 3 <= 1 << 24:
        present = np.zeros(n ** 3, bool)
        present[grams] = True
        distinct = np.flatnonzero(present)
        index = np.empty(n ** 3, np.int64)
        index[distinct] = np.arange(len(distinct))
        index = index[grams]
    else:
        distinct, index = np.unique(grams, return_inverse=True)
    vectors = np.stack([_letter_vector(int(c), dimensions) for c in letters])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(distinct), _STEP):
        block = distinct[low:low + _STEP]
        bound = first[block // (n * n)] * second[block // n % n] * vectors[block % n]
        if len(distinct) > _STEP:
            here = (index >= low) & (index < low + _STEP)
            cells = owner[here] * len(block) + index[here] - low
        else:
            cells = owner * len(block) + index
        counts = np.bincount(cells, minlength=size * len(block)).reshape(size, len(block))
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                    dimensions: int = DIMENSIONS) -> LanguageModel:
    """Bundle one prototype per language from all rows with a text and a language.

    Rows with a null text or language teach nothing.  Only one vector per
    language reaches the Spark driver.  No usable row gives a model without
    languages, which finds every text undetermined.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches, budget=1 << 20):
            names = part.column("lang").to_pylist()
            order = {name: i for i, name in enumerate(dict.fromkeys(names))}
            rows = np.fromiter((order[name] for name in names), np.int64, len(names))
            found = profiles(part.column("text").to_pylist(), rows, len(order), dimensions)
            for name, i in order.items():
                sums[name] = sums.get(name, 0) + found[i].astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    parts = map_texts(rows, run, "lang string, profile array<double>")
    found = sorted((r.lang, r.total.toArray()) for r in parts.groupBy("lang").agg(
        Summarizer.sum(array_to_vector("profile")).alias("total")).collect())
    found = [(name, v / norm) for name, v in found if (norm := np.linalg.norm(v)) > 0]
    return LanguageModel(tuple(name for name, _ in found),
                         np.array([v for _, v in found], np.float32).reshape(len(found), dimensions))


def _predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    n = len(texts)
    if not model.languages:
        return [UNDETERMINED] * n, np.zeros(n)
    found = profiles(texts, np.arange(n), n, model.prototypes.shape[1])
    norms = np.linalg.norm(found, axis=1)
    cosines = found @ model.prototypes.T / np.maximum(norms, 1e-9)[:, None]
    best = cosines.argmax(axis=1)
    scores = np.where(norms > 0, np.clip(cosines[np.arange(n), best], 0, 1), 0).astype(np.float64)
    letter = _letter_table()
    none = [not t or (not m and not any(letter[ord(c)] for c in t)) for t, m in zip(texts, norms, strict=True)]
    return [UNDETERMINED if x else model.languages[b] for x, b in zip(none, best, strict=True)], scores


def detect_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``, the cosine cut to 0..1.

    Whole texts are read.  A null text or one without a letter is ``und`` with
    score 0.  Equal cosines go to the first language by name.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, budget=1 << 20):
            names, scores = _predict(part.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), run,
                     f"doc_id {kind}, lang_pred string, score double")


def keep_languages(docs: DataFrame, model: LanguageModel, min_score: float, text: str = "text",
                   short: int = 200) -> DataFrame:
    """The documents whose language is known with at least ``min_score``, all columns as they were.

    Few trigrams give a small cosine whatever the language, so a text of fewer than
    ``short`` characters only needs a letter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text, 1 << 20):
            names, scores = _predict(part.column(text).to_pylist(), model)
            known = np.array([name != UNDETERMINED for name in names], bool)
            sizes = pc.fill_null(pc.utf8_length(part.column(text)), 0).to_numpy(zero_copy_only=False)
            yield part.filter(pa.array(known & ((scores >= min_score) | (sizes < short))))

    return map_texts(docs, run, docs.schema)
