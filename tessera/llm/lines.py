"""Removal of lines that repeat across documents, by a sharded perfect-hash index.

Every distinct line is known by a 64-bit hash.  The hashes of lines that occur in
two or more documents are dealt into shards; each shard is a minimal perfect hash
over its hashes with parallel arrays of fingerprints, document counts and first
owners.  Documents send only hashes to the shards, never lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import BLANKS, lower_ascii, map_texts, store, text_slices

MIN_CHARS = 10
#: Lines per shard of the index; a shard takes about 24 bytes a line.
SHARD_LINES = 1 << 18
#: A line held by more than one in so many of all kept (document, line) pairs is
#: looked up in a broadcast table, which so has at most this many rows.
COMMON_SHARE = 1 << 14

# what a row is to a shard, in the order in which a shard reads them
_INDEX, _PROBE, _DECIDED = 0, 1, 2

_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys.

    Each level hashes the keys left over into a bit array and keeps those that
    fall alone; a key's slot is the number of set bits before its own.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64((level + 1) * _STEP % (1 << 64))) * _MIX
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(_STEP)
        return ((mixed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, before, total = [], [], 0
        while len(keys):
            size = 2 * len(keys) + 1
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            before.append(total + np.cumsum(alone) - alone)
            total += int(alone.sum())
            keys = keys[~alone[place]]
        return cls(levels, before)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not built in gets any slot or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, before) in enumerate(zip(self.levels, self.before, strict=True)):
            place = self._place(keys[left], level, len(alone))
            hit = alone[place]
            out[left[hit]] = before[place[hit]]
            left = left[~hit]
        return out


@dataclass
class LineShard:
    """Fingerprint, document count and first owner of each line, by perfect-hash slot."""

    index: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineShard:
        index = PerfectHash.build(keys)
        order = np.argsort(index.slots(keys))
        return cls(index, keys[order], np.minimum(counts[order], 0xFFFFFFFF).astype(np.uint32), owners[order])

    def repeated_elsewhere(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which (line, document) pairs are copies of a line that an earlier document owns."""
        slots = self.index.slots(keys)
        found = slots >= 0
        found[found] = self.fingerprints[slots[found]] == keys[found]
        found[found] = (self.counts[slots[found]] >= 2) & (self.owners[slots[found]] != docs[found])
        return found


def line_key(line: Column) -> Column:
    """A line without outer ASCII blanks, A to Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line``: the hash of each distinct line key of at least ``min_chars`` characters."""
    keys = F.transform(F.split("text", "\n", -1), line_key)
    long = F.filter(keys, lambda k: F.char_length(k) >= min_chars)
    return docs.where("doc_id is not null").select("doc_id", F.explode(F.array_distinct(F.transform(long, lambda k: F.xxhash64(k)))).alias("line"))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, line``: hashes of lines that a document shares with one of lesser ``doc_id``."""
    spark = docs.sparkSession
    lines = _document_lines(docs, min_chars)
    shared = store(lines.groupBy("line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("owner"),
                                             F.max("doc_id").alias("last"))
                   .where("owner < last").drop("last"), "shared-lines")
    total = shared.agg(F.count("*").alias("lines"), F.sum("documents").alias("pairs")).first()
    if not total.lines:
        return lines.where("false")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total.lines // SHARD_LINES))
    common = shared.where(F.col("documents") * COMMON_SHARE > F.lit(total.pairs)).select("line", "owner")
    probes = lines.join(F.broadcast(common), "line", "left").where("owner is null or owner < doc_id").select(
        "doc_id", "line", F.when(F.col("owner").isNull(), _PROBE).otherwise(_DECIDED).alias("kind"),
        F.lit(0).cast("long").alias("documents"))
    index = shared.select(F.col("owner").alias("doc_id"), "line", F.lit(_INDEX).alias("kind"), "documents")
    # what the broadcast table has decided needs no shard of its own and spreads evenly
    spread = F.when(F.col("kind") == _DECIDED, F.xxhash64("doc_id")).otherwise(F.col("line"))
    dealt = index.unionByName(probes).withColumn("shard", F.pmod(spread, F.lit(shards)))
    dealt = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, built = None, [], None
        for batch in batches:
            doc, line, kind, documents, numbers = (
                batch.column(c).to_numpy() for c in ("doc_id", "line", "kind", "documents", "shard"))
            cuts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]).tolist() if len(numbers) else []
            for start, stop in zip(cuts, [*cuts[1:], len(numbers)]):
                if numbers[start] != shard:
                    shard, parts, built = numbers[start], [], None
                rows = slice(start, stop)
                own = kind[rows] == _INDEX
                if own.any():
                    parts.append((line[rows][own].view(np.uint64), documents[rows][own], doc[rows][own]))
                if own.all():
                    continue
                if built is None and parts:
                    built = LineShard.build(*(np.concatenate(x) for x in zip(*parts)))
                gone = kind[rows] == _DECIDED
                ask = kind[rows] == _PROBE
                if built is not None:
                    gone[ask] = built.repeated_elsewhere(line[rows][ask].view(np.uint64), doc[rows][ask])
                if gone.any():
                    yield pa.RecordBatch.from_arrays([pa.array(doc[rows][gone]), pa.array(line[rows][gone])],
                                                     ["doc_id", "line"])

    return map_texts(dealt, run, "doc_id long, line long")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, counts: bool = False) -> DataFrame:
    """Documents without the lines that a document of lesser ``doc_id`` holds already.

    Lines are cut at \\n only.  They are compared without outer ASCII blanks and
    with A to Z lower-cased; lines of fewer than ``min_chars`` characters always
    stay, and so do all lines of the least ``doc_id`` that holds them.  All
    columns stay; ``text`` is rewritten and a null text stays null.  With
    ``counts``, only ``doc_id`` and ``text`` are returned, with ``n_lines`` before
    and ``n_dropped``.
    """
    gone = repeated_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_chars)
    gone = gone.groupBy("doc_id").agg(F.collect_list("line").alias("__gone"))
    if counts:
        docs = docs.select("doc_id", "text")
    joined = docs.join(gone, "doc_id", "left").select(*docs.columns, "__gone")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def clean(text: str, lines: set[int]) -> tuple[str, int]:
        kept, all_lines = [], text.split("\n")
        for line in all_lines:
            key = line.strip(BLANKS)
            if len(key) < min_chars or xxhash.xxh64_intdigest(
                    key.translate(lower).encode("utf-8", "surrogatepass"), 42) not in lines:
                kept.append(line)
        return "\n".join(kept), len(all_lines) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, dropped = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
            before = [t.count("\n") + 1 if t else 1 for t in texts]
            for i, lines in enumerate(part.column("__gone").to_pylist()):
                if lines and texts[i] is not None:
                    texts[i], dropped[i] = clean(texts[i], {x & (1 << 64) - 1 for x in lines})
            at = part.schema.get_field_index("text")
            part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
            part = part.drop_columns(["__gone"])
            if counts:
                part = part.append_column("n_lines", pa.array(before, pa.int64()))
                part = part.append_column("n_dropped", pa.array(dropped))
            yield part

    added = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped")] if counts else []
    return map_texts(joined, run, T.StructType([*docs.schema.fields, *added]))
