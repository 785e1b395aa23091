"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into 32 segments of two bits, and each segment
is replaced by its count of set bits.  The Manhattan distance of two count
vectors never exceeds the Hamming distance of the fingerprints.  So when the
segments are dealt into ``max_bits + 3`` blocks, two fingerprints within
``max_bits`` agree on the counts of at least three whole blocks.  Each choice of
three blocks is a grid over the count vectors, and fingerprints are compared
only inside their cells: first by Manhattan distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import map_texts, store, text_slices

_SEED = 42
_SEGMENTS = 32
_LOW = 0x5555555555555555
#: Members of one cell that a task compares at once; longer cells are split.
CELL_ROWS = 16384


def simhash(text: str | None, width: int) -> int:
    """Unsigned 64-bit fingerprint of the word shingles of a text; 0 without a word."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(width, len(words))
    starts = (ends - sizes)[:len(words) - width + 1].tolist()
    stops = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for low in range(0, len(starts), 65536):
        some = slice(low, low + 65536)
        hashes = np.array([digest(line[a:b], _SEED) for a, b in zip(starts[some], stops[some])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprint_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.array([simhash(t, width) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, as 32 numbers in one long: 0, 1 and 2 are 00, 01 and 11."""
    other = F.shiftrightunsigned(fingerprint, 1)
    some, both = (x.bitwiseAND(F.lit(_LOW)) for x in (fingerprint.bitwiseOR(other), fingerprint.bitwiseAND(other)))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid_masks(max_bits: int) -> list[int]:
    """For each choice of three blocks of segments, the bits of their counts as a signed long."""
    blocks = max_bits + 3
    if blocks > _SEGMENTS:
        raise ValueError(f"max_bits can be at most {_SEGMENTS - 3}")
    masks = [sum(3 << 2 * s for s in range(_SEGMENTS) if s % blocks == b) for b in range(blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(masks, 3))]


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are within ``max_bits``: the count vectors decide first, the bits in the end."""
    low, one = np.uint64(_LOW), np.uint64(1)
    counts = [(x | x >> one) & low | (x & x >> one & low) << one for x in (a, b)]
    near = np.bitwise_count(counts[0] ^ counts[1]) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= max_bits
    return near


def _span(members: np.ndarray, max_bits: int, others: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what is near within one cell, or across two parts of one.

    Walks outward from one member at a time and looks only at members not yet
    reached, so a tight group costs about one pass and gives one link a member.
    """
    links: list[tuple[int, int]] = []
    if others is not None:
        members = np.concatenate([members, others])
    waiting = members
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            at = front.pop()
            near = _near(waiting, np.full(len(waiting), at, np.uint64), max_bits)
            if near.any():
                reached = waiting[near]
                links += [(int(at), int(x)) for x in reached]
                front += list(reached)
                waiting = waiting[~near]
    return links


def _links_in_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Spanning links of whole cells; ``cells`` is sorted."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    found = []
    pairs = starts[sizes == 2]
    if len(pairs):
        near = _near(prints[pairs], prints[pairs + 1], max_bits)
        found.append(np.stack([prints[pairs][near], prints[pairs + 1][near]], axis=1))
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        links = _span(prints[start:start + size], max_bits)
        if links:
            found.append(np.array(links, np.uint64))
    return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)


def near_links(prints: DataFrame, max_bits: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct ``fingerprint`` a row.  Two fingerprints that
    are near end up connected, directly or over others; not every near pair
    is listed, so a large group of near copies gives about one link a member
    and cell.  Cells above ``cell_rows`` members are cut into parts, and all
    pairs of parts are compared in tasks of their own.
    """
    counts = segment_counts(F.col("fingerprint"))
    grids = F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(_grid_masks(max_bits))])
    rows = prints.select("fingerprint", F.explode(grids).alias("cell"))
    rows = rows.repartition("cell").sortWithinPartitions("cell")

    def table(links: np.ndarray) -> pa.RecordBatch:
        signed = links.astype(np.uint64).view(np.int64).reshape(-1, 2)
        none = pa.nulls(len(signed))
        return pa.RecordBatch.from_arrays(
            [pa.array(signed[:, 0]), pa.array(signed[:, 1]), none.cast(pa.int64()), none.cast(pa.int32()),
             none.cast(pa.binary())], ["a", "b", "cell", "part", "members"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held, split, part = np.zeros(0, np.int64), np.zeros(0, np.uint64), None, 0
        for batch in batches:
            cells = np.concatenate([cells, batch.column("cell").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            last = int(np.searchsorted(cells, cells[-1]))
            if split is not None and (last or cells[0] != split):
                # the end of a cell of which parts have gone out
                end = int(np.searchsorted(cells, split, side="right"))
                if end:
                    yield block(split, part, held[:end])
                cells, held, last, split, part = cells[end:], held[end:], last - end, None, 0
            if last > 0:
                yield table(_links_in_cells(cells[:last], held[:last], max_bits))
                cells, held = cells[last:], held[last:]
            while len(cells) > cell_rows:
                split = cells[0]
                yield block(split, part, held[:cell_rows])
                cells, held, part = cells[cell_rows:], held[cell_rows:], part + 1
        if split is not None and len(cells):
            yield block(split, part, held)
        elif len(cells):
            yield table(_links_in_cells(cells, held, max_bits))

    def block(cell: int, part: int, members: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([int(cell)], pa.int64()),
             pa.array([part], pa.int32()), pa.array([members.tobytes()], pa.binary())],
            ["a", "b", "cell", "part", "members"])

    found = store(map_texts(rows, run, "a long, b long, cell long, part int, members binary"), "near-links")
    parts = found.where("cell is not null").select("cell", "part", "members")
    other = parts.select("cell", F.col("part").alias("other_part"), F.col("members").alias("others"))
    pairs = parts.join(other, "cell").where("part <= other_part")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, more = (np.frombuffer(row[k], np.uint64) for k in ("members", "others"))
                links = _span(own, max_bits, None if row["part"] == row["other_part"] else more)
                signed = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[:, 0]), pa.array(signed[:, 1])], ["a", "b"])

    return found.where("a is not null").select("a", "b").unionByName(map_texts(pairs, across, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Words are runs of characters other than ASCII blanks, in lower-cased ASCII;
    shingles are ``width`` words.  Documents are linked when their fingerprints
    differ in at most ``max_bits`` bits, and ``component_id`` is the least
    ``doc_id`` that links reach.  Exact copies share a fingerprint and are never
    paired.  Null, empty and blank texts all have fingerprint 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = store(fingerprint_documents(docs, width), "fingerprints")
    linked = connected_components(near_links(prints.select("fingerprint").distinct(), max_bits))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(
        linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """The documents without near duplicates and the one with the least ``doc_id`` of each group.

    Rows that repeat a ``doc_id`` stay together; all columns stay as they were.
    """
    extra = near_duplicates(docs, width, max_bits).where("component_id < doc_id").select("doc_id")
    return docs.join(extra.distinct(), "doc_id", "left_anti").select(*docs.columns)
