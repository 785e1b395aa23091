"""Packing of tokenised documents into training sequences of fixed capacity.

Documents are cut into pieces of at most the capacity.  Only the number of pieces
of each length matters for the plan, so the plan is made from one small table:
the longest piece left opens a sequence, and the gap is filled by a single length,
a pair or a triple of lengths that sums to it exactly.  Where no such sum is left
the largest piece that fits goes in and the search goes on with the smaller gap.
Each pattern found is used as often as its lengths are available.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import map_texts, store, text_slices

CAPACITY = 2048
END_ID = 0
#: Text chunks whose ids a worker remembers, and the longest of them.
_CACHE_CHUNKS, _CACHE_CHARS = 400_000, 48
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


class ChunkIds(dict):
    """Token ids of text chunks as little-endian 32-bit bytes, remembered per worker.

    Holds for vocabularies of ``tokenizers`` that lower-case, drop white space and
    split letters from marks, so that chunks between blanks are independent.
    Words of Latin letters go straight to the vocabulary's merges; all other
    chunks take the tokenizer's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = {c: self.tokenizer.normalizer.normalize_str(chr(c)) for c in range(0x250) if chr(c).isalpha()}
        self.letters = {c: split.pre_tokenize_str(x)[0][0] for c, x in plain.items() if len(x) == 1 and x.isalpha()}
        self[""] = b""

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(_MARKS)
        if word and len(word) < len(chunk) and word.isalpha() and ord(word[-1]) in self.letters:
            ids = self[word] + self[chunk[len(word):]]
        elif chunk.isalpha() and (chunk.isascii() or self.letters.keys() >= set(map(ord, chunk))):
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(chunk.translate(self.letters))])
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(chunk) <= _CACHE_CHARS:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > _CACHE_CHUNKS:
            # common words come early in any text, so the oldest entries are worth most
            oldest = list(islice(self.items(), _CACHE_CHUNKS // 2))
            self.clear()
            self.update(oldest)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" "))) if text else b""


_WORKER: dict[str, ChunkIds] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     keep_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, task, rank``.

    A document's ids are those of its whole text and then ``end_id``; a null text
    counts as empty.  Only longer documents are cut.  ``rank`` numbers the pieces
    of equal length within ``task``.  ``keep_ids`` adds the ids themselves.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _WORKER.get(tokenizer) or _WORKER.setdefault(tokenizer, ChunkIds(tokenizer))
        task, used = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for part in text_slices(batches):
            at, number, starts, sizes, sums, ranks, ids = [], [], [], [], [], [], []
            for i, line in enumerate(map(chunks.encode, part.column("text").to_pylist())):
                line += end
                for n, low in enumerate(range(0, len(line), 4 * capacity)):
                    piece = line[low:low + 4 * capacity]
                    size = len(piece) // 4
                    at.append(i), number.append(n), starts.append(low // 4), sizes.append(size)
                    sums.append(zlib.crc32(piece)), ranks.append(used[size])
                    used[size] += 1
                    if keep_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = {"doc_id": part.column("doc_id").take(pa.array(at, pa.int64())), "piece": pa.array(number, pa.int32()),
                       "start": pa.array(starts, pa.int64()), "length": pa.array(sizes, pa.int64()),
                       "ids_crc32": pa.array(sums, pa.int64()), "task": pa.array([task] * len(at), pa.int32()),
                       "rank": pa.array(ranks, pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return map_texts(docs.select("doc_id", "text"), run,
                     f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long"
                     + ", ids array<int>" * keep_ids)


def _exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first, or None."""
    if left[gap]:
        return [gap]
    there = np.flatnonzero(left[:gap])
    pairs = there[2 * there >= gap]
    hit = pairs[(left[gap - pairs] > 0) & ((2 * pairs != gap) | (left[pairs] > 1))]
    if len(hit):
        return [int(hit[-1]), gap - int(hit[-1])]
    for a in there[3 * there >= gap][::-1].tolist():
        rest = gap - a
        b = there[(2 * there >= rest) & (there < rest) & (there <= a)]
        c = rest - b
        need_b = 1 + (b == a) + (b == c)
        need_c = 1 + (c == b) + (c == a)
        hit = b[(left[b] >= need_b) & (left[c] >= need_c)]
        if len(hit):
            return [a, int(hit[-1]), rest - int(hit[-1])]
    return None


def plan_sequences(available: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` patterns that use every piece once.

    ``available[n]`` is the number of pieces of length n.  Work and result
    depend on the number of lengths, not on the number of pieces.
    """
    left = available.astype(np.int64).copy()
    patterns = []
    top = capacity
    while top:
        if not left[top]:
            top -= 1
            continue
        lengths, gap = [top], capacity - top
        left[top] -= 1
        while gap:
            fill = _exact_fill(left, gap)
            if fill is None:
                fits = np.flatnonzero(left[:gap])
                if not len(fits):
                    break
                fill = [int(fits[-1])]
            lengths += fill
            gap -= sum(fill)
            for n in fill:
                left[n] -= 1
        used, often = np.unique(lengths, return_counts=True)
        more = int((left[used] // often).min())
        left[used] -= more * often
        patterns.append((1 + more, lengths))
    return patterns


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored rows of ``tokenized_pieces``.

    Pieces of a sequence lie one after another from offset 0 without gaps and
    never beyond ``capacity``.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).cache()
    available = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        available[row.length] = row.n
    next_rank, next_id, slots = np.zeros(capacity + 1, np.int64), 0, []
    for times, lengths in plan_sequences(available, capacity):
        offset = 0
        for n in lengths:
            slots.append((n, int(next_rank[n]), int(next_rank[n]) + times, next_id - int(next_rank[n]), offset))
            next_rank[n] += times
            offset += n
        next_id += times
    plan = spark.createDataFrame(slots, "length long, low long, high long, shift long, offset long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(counts, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before")
    # a row or more for each pattern found: at most a few thousand, whatever the input
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= low and rank < high")
    return placed.withColumn("sequence_id", F.col("rank") + F.col("shift")).select(
        *[c for c in pieces.columns if c not in ("task", "rank")], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and place every piece in a sequence of at most ``capacity`` tokens."""
    pieces = store(tokenized_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    return pack_pieces(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence in order, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
