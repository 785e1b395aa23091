"""Benchmark passages inside documents, found with the q-gram lemma.

An occurrence of a passage of m bytes with at most k edits shares at least
m + 1 - q - k*q of its q-grams with the text, all on k + 1 neighbouring diagonals
(text position minus passage position).  Diagonals are dealt into overlapping
bands so that every such group lies in one band; bands with enough shared
q-grams are verified by aligning the passage within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.texts import map_texts, text_slices

#: Length of a q-gram in bytes; it is read as two overlapping 8-byte numbers.
GRAM = 12
#: Share of a passage's bytes that may be edited.
EDIT_RATE = 0.05
#: Passages of one search together have at most about so many bytes.
BLOCK_BYTES = 8 << 20

_PLAIN = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))
_FILTER_BITS = 20


def plain(text: str | None) -> bytes:
    """Lower-case words of letters and digits, one blank between them, as UTF-8."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()) if text else b""


def _grams(line: bytes) -> np.ndarray:
    """A 64-bit mix of every q-gram of ``line``."""
    n = len(line) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    head = np.ndarray((n,), "<u8", line, 0, (1,))
    tail = np.ndarray((n,), "<u8", line, GRAM - 8, (1,))
    return (head * np.uint64(0x9E3779B97F4A7C15)) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass
class PassageIndex:
    """Q-grams of a block of passages, sorted, with their passage and place."""

    ids: list
    lines: list[bytes]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    present: np.ndarray
    short: dict[bytes, list]


def index_passages(passages: list[tuple[object, bytes]], edit_rate: float = EDIT_RATE) -> PassageIndex:
    """Index passages; those under ``GRAM`` bytes hold no q-gram and are kept for an exact search.

    The edit budget is ``edit_rate`` of the length, less where the lemma would
    otherwise ask for no shared q-gram at all.
    """
    short: dict[bytes, list] = {}
    for i, p in passages:
        if 0 < len(p) < GRAM:
            short.setdefault(p, []).append(i)
    passages = [(i, p) for i, p in passages if len(p) >= GRAM]
    sizes = np.array([len(p) for _, p in passages], np.int64)
    edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - GRAM) // GRAM)
    grams = [_grams(p) for _, p in passages]
    owner = np.repeat(np.arange(len(passages)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
    flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[flat >> np.uint64(64 - _FILTER_BITS)] = True
    return PassageIndex([i for i, _ in passages], [p for _, p in passages], edits,
                        sizes + 1 - GRAM - edits * GRAM, flat[order], owner[order], place[order], present, short)


def _short_passages(line: bytes, short: dict[bytes, list]) -> list[tuple[object, int, int, int]]:
    """The first place of each short passage that stands as whole words in ``line``."""
    found, sizes, at = {}, sorted({len(p) for p in short}), 0
    for word in line.split(b" "):
        for size in sizes:
            piece = line[at:at + size]
            if piece in short and line[at + size:at + size + 1] in b" " and at + size <= len(line):
                found.setdefault(piece, at)
        at += len(word) + 1
    return [(i, 0, at, at + len(p)) for p, at in found.items() for i in short[p]]


def _bands(line: bytes, index: PassageIndex) -> list[tuple[int, int]]:
    """(passage, first diagonal) of every band that shares enough q-grams with ``line``."""
    grams = _grams(line)
    at = np.flatnonzero(index.present[grams >> np.uint64(64 - _FILTER_BITS)])
    if len(at) < index.needed.min(initial=1 << 62):
        return []
    low = np.searchsorted(index.grams, grams[at], "left")
    many = np.searchsorted(index.grams, grams[at], "right") - low
    if many.sum() == 0:
        return []
    entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    owner = index.owner[entry]
    diagonal = np.repeat(at, many) - index.place[entry]
    width = index.edits[owner] + 1
    band = diagonal // width
    # a band holds 2k + 2 diagonals and starts every k + 1, so it overlaps the next by half
    shift = (len(line) + max(map(len, index.lines))) * 2
    keys = np.concatenate([owner * shift * 2 + band + shift, owner * shift * 2 + band - 1 + shift])
    keys, counts = np.unique(keys, return_counts=True)
    owner, band = keys // (shift * 2), keys % (shift * 2) - shift
    enough = counts >= index.needed[owner]
    return [(int(o), int(b * (index.edits[o] + 1))) for o, b in zip(owner[enough], band[enough])]


def align(line: bytes, passage: bytes, diagonal: int, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best alignment of ``passage`` within the band, or None above the budget.

    The band holds the diagonals from ``diagonal`` to ``diagonal + 3 * edits + 1``:
    those of the filter's band and as many more as the budget lets an
    alignment drift.  Equal costs go to the first start.
    """
    low = diagonal - edits
    width = 4 * edits + 2
    at = line.find(passage, max(0, low), max(0, low + width + len(passage)))
    if at >= 0:
        return 0, at, at + len(passage)
    if not edits:
        return None
    pad = np.full(len(passage) + width, 256, np.int64)
    part = np.frombuffer(line[max(0, low):max(0, low + len(pad))], np.uint8)
    skip = max(0, -low)
    pad[skip:skip + len(part)] = part
    one = 1 << 20
    steps = np.arange(width) * one
    cost = np.arange(width, dtype=np.int64)
    for i, c in enumerate(passage):
        new = cost + (pad[i:i + width] != c) * one
        new[:-1] = np.minimum(new[:-1], cost[1:] + one)
        cost = np.minimum.accumulate(new - steps) + steps
    best = int(cost.argmin())
    used, start = divmod(int(cost[best]), one)
    if used > edits:
        return None
    return used, max(0, low + start), min(len(line), low + len(passage) + best)


def find_passages(text: str | None, index: PassageIndex) -> list[tuple[object, int, int, int]]:
    """(passage id, edits, start, end) of the best occurrence of each passage in the plain text."""
    line = plain(text)
    exact = _short_passages(line, index.short) if index.short else []
    if not index.ids:
        return exact
    best: dict[int, tuple[int, int, int]] = {}
    for owner, diagonal in _bands(line, index):
        if best.get(owner, (1,))[0] > 0:
            found = align(line, index.lines[owner], diagonal, int(index.edits[owner]))
            if found and found < best.get(owner, (1 << 62,)):
                best[owner] = found
    return [(index.ids[o], *found) for o, found in sorted(best.items())] + exact


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, bytes]]]:
    """Passages in blocks of about ``BLOCK_BYTES``, each fetched on its own."""
    held, size = [], 0
    for row in benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).toLocalIterator():
        line = plain(row.text)
        held.append((row.item_id, line))
        size += len(line)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: each benchmark passage that a document holds.

    Texts and passages are compared as lower-case words of letters and digits;
    ``start`` and ``end`` are byte places in that plain form of the document.
    The best occurrence of each passage is returned.  Every document is
    searched for every passage; a benchmark above ``BLOCK_BYTES`` is searched
    in blocks of that size.  A passage under ``GRAM`` bytes must stand unedited as whole words.  Null and empty texts hold nothing.
    """
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, start long, end long"
    rows, item_type = docs.select("doc_id", "text"), to_arrow_type(benchmark.schema["item_id"].dataType)
    found = None
    for block in _blocks(benchmark, "item_id", "text"):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = index_passages(block, edit_rate)
            for part in text_slices(batches):
                ids = part.column("doc_id")
                hits = [(i, *hit) for i, text in enumerate(part.column("text").to_pylist())
                        for hit in find_passages(text, index)]
                if hits:
                    at, items, edits, starts, ends = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(at)), pa.array(items, item_type), pa.array(edits, pa.int32()),
                         pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                        ["doc_id", "item_id", "edits", "start", "end"])
        part = map_texts(rows, run, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The documents that hold no benchmark passage, all columns as they were."""
    for block in _blocks(benchmark, "item_id", "text"):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = index_passages(block, edit_rate)
            for part in text_slices(batches):
                texts = part.column("text").to_pylist()
                yield part.filter(pa.array([not find_passages(t, index) for t in texts], pa.bool_()))
        docs = map_texts(docs, run, docs.schema)
    return docs
