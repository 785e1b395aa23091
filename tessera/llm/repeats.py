"""Periodic runs of words: stretches of a text that repeat themselves back to back.

A run with period q is a stretch of at least two periods in which every word equals
the one q places before it, and which no neighbouring word extends.  Runs come from
stuck generators, templates and broken page extraction.

Squares, two equal stretches side by side, are caught online.  Whenever a block of a
power of two of words is complete, a catcher keeps its fingerprint.  Every word that
follows ends a suffix of the same length, whose fingerprint is compared with those of
the two catchers of that length whose distance fits it.  The first half of every
square holds such a block, so none is missed.  A hit is then followed word by word in
both directions, and the squares of one stretch merge into its run.  Each comparison
looks back only, and all words of a slice of texts take it at once as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.texts import map_texts, text_slices

MIN_WORDS = 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


def _matched(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``period`` places before them."""
    length, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(active):
        here = at[active, None] + step * (length[active, None] + np.arange(width))
        before = here - period[active, None]
        inside = (before >= 0) & (here < len(words))
        same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, before, 0)])
        whole = same.all(axis=1)
        length[active] += np.where(whole, width, same.argmin(axis=1))
        active = active[whole]
        width = min(2 * width, max(16, (1 << 20) // max(len(active), 1)))
    return length


def find_runs(words: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """Rows of ``start, length, period`` of all runs of at least ``least`` words, by start and period.

    ``words`` holds a number for each word of all texts one after another, with a number
    that occurs nowhere else between two texts; ``longest`` is the length of the longest text.
    """
    runs = np.zeros((0, 3), np.int64)
    marks, size = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while 2 * (2 * size - 1) <= longest:
        # catchers of this size answer for periods from 2 * size - 1 to twice that
        catchers, hits = marks[size - 1::size], []
        for block in (1, 2):
            first = block * size + 2 * size - 2
            suffixes = marks[first:]
            rows = len(suffixes) // size
            same = suffixes[:rows * size].reshape(rows, size) == catchers[:rows, None]
            hit = np.flatnonzero(same)
            if rest := len(suffixes) - rows * size:
                hit = np.concatenate([hit, rows * size + np.flatnonzero(suffixes[-rest:] == catchers[rows])])
            hits.append(np.stack([hit + first - (hit // size * size + size - 1), hit + first]))
        period, end = np.concatenate(hits, axis=1)
        # hits of neighbouring blocks at one distance belong together
        order = np.lexsort((end, period))
        period, end = period[order], end[order]
        opens = np.ones(len(end), bool)
        opens[1:] = (np.diff(period) != 0) | (np.diff(end) != size)
        at = np.flatnonzero(opens)
        span = np.diff(np.append(at, len(end))) * size
        period, end = period[at], end[at]
        # a square needs a whole period of equal words; less than a block more may follow on either side
        far = span + 2 * (size - 1) >= np.maximum(least - period, period)
        period, end, span = period[far], end[far], span[far]
        if len(runs) and len(end):
            fresh = ~_explained(runs, len(words), end - size + 1 - period, end - size + span, period)
            period, end = period[fresh], end[fresh]
        if len(end):
            back, ahead = _matched(words, end, period, -1), _matched(words, end + 1, period, 1)
            length = back + ahead + period
            true = length >= np.maximum(2 * period, least)
            found = np.stack([end + 1 - back - period, length, period], axis=1)[true]
            runs = np.unique(np.concatenate([runs, found]), axis=0)
            # a run with period q also has the periods 2q, 3q and so on: keep the smallest
            runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))] if len(runs) else runs
        marks[size:] = _mixed(marks[size:] + _mixed(marks[:-size] + np.uint64(size)))
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _explained(runs: np.ndarray, n: int, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which stretches lie in a known run whose period divides theirs, so that they say nothing new.

    Looks at the longest run over either end and the middle; a stretch that is missed
    here costs time, not correctness.
    """
    owner = np.full(n, -1, np.int64)
    for k in np.argsort(runs[:, 1], kind="stable").tolist():
        owner[runs[k, 0]:runs[k, 0] + runs[k, 1]] = k
    known = np.zeros(len(low), bool)
    for place in (low, (low + high) // 2, high):
        k = owner[place]
        start, length, q = runs[k].T
        known |= (k >= 0) & (start <= low) & (high < start + length) & (period % q == 0)
    return known


def collapse_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """Replace ``text`` by its words without the repeats, and add ``n_words`` and ``runs``.

    Words are what ASCII blanks separate.  ``runs`` lists ``start`` (word number from 0),
    ``length`` and ``period`` of every run of at least ``least`` words, by start and then
    period.  The first period of each run stays, and so does every word outside of
    runs; the new text has one blank between words.  A null text has no words and
    gives an empty text.  All rows and all other columns stay, except older ones called
    ``n_words`` or ``runs``.
    """
    docs = docs.drop("n_words", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, budget=1 << 22):
            lists = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
            parents, tokens = pc.list_parent_indices(lists), lists.flatten()
            true = pc.not_equal(tokens, "")  # a blank at either end leaves an empty piece
            parents, tokens = parents.filter(true).to_numpy(), tokens.filter(true)
            sizes = np.bincount(parents, minlength=part.num_rows)
            codes = tokens.dictionary_encode()
            # one place more after each text, for a number of its own
            places = np.arange(len(tokens)) + parents
            words = np.arange(len(codes.dictionary), len(codes.dictionary) + len(tokens) + part.num_rows)
            words[places] = codes.indices.to_numpy()
            runs = find_runs(words, int(sizes.max(initial=0)), least)
            kept = np.zeros(len(words) + 1, np.int64)
            np.add.at(kept, runs[:, 0] + runs[:, 2], 1)
            np.add.at(kept, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(kept)[places] == 0
            starts = np.cumsum(sizes + 1) - sizes - 1
            owner = np.searchsorted(starts, runs[:, 0], "right") - 1
            offsets = lambda rows: pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.num_rows))]), pa.int32())
            text = pc.binary_join(pa.ListArray.from_arrays(offsets(parents[kept]), tokens.filter(pa.array(kept))), " ")
            found = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            part = part.set_column(part.schema.get_field_index("text"), "text", text)
            yield part.append_column("n_words", pa.array(sizes, pa.int64())).append_column(
                "runs", pa.ListArray.from_arrays(offsets(owner), found))

    added = T.StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>")
    return map_texts(docs, run, T.StructType([*docs.schema.fields, *added.fields]))
