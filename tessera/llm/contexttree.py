"""Scoring of texts by context-tree weighting over bytes.

Each byte is coded as eight binary decisions.  For every decision and every number
of preceding bytes from 0 to ``depth`` the corpus gives counts of zeros and ones, and
with them a Krichevsky-Trofimov estimate.  The weighting compares, node by node, how
well a context and its longer contexts have coded the corpus, and mixes the
estimates of all depths by that.  A word-frequency baseline is scored beside it.

Spark works out the cost of every byte sequence that the texts hold.  Scoring tasks
keep the costs of frequent sequences in memory and leave the others to a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import map_texts, store, text_slices

DEPTH = 5
#: Places of the cost table that scoring tasks hold in memory, 12 bytes each.  Where
#: two sequences want one place, the more frequent has it; the other's cost is joined.
TABLE_BITS = 21
#: Words with at least one in so many of all tokens are counted in the scoring
#: task; they are at most so many.  The counts of all others are joined.
COMMON_SHARE = 1 << 18

_END = b"\n"
_GRAM, _WORD, _TEXT = 0, 1, 2
_MIX = 0x9E3779B97F4A7C15


def _stored(df: DataFrame, label: str) -> DataFrame:
    """:func:`store`, packed tighter: these tables are many times larger than those of other jobs."""
    return store(df, label, "zstd")


def _line(text: str | None) -> bytes:
    """Lower-cased ASCII words with one blank between them."""
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().split()) if text else b""


def _grams(lines: list[bytes], depth: int) -> np.ndarray:
    """For every byte of every line and its end: the ``depth`` bytes before it, then itself, as one number."""
    start = _END * depth
    flat = b"".join(start + line + _END for line in lines) + bytes(8)
    n = len(flat) - 8 - depth
    grams = np.ndarray((n,), ">u8", flat, 0, (1,)).astype(np.uint64) >> np.uint64(8 * (7 - depth))
    if len(lines) > 1:
        sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1 + depth
        keep = np.ones(n, bool)
        for i in range(depth):  # grams that reach into the next line
            keep[np.cumsum(sizes)[:-1] - depth + i] = False
        grams = grams[keep]
    return grams.view(np.int64)


def _word_hash(words) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], np.uint64).view(np.int64)


def corpus_counts(docs: DataFrame, teaches: Column, depth: int = DEPTH) -> DataFrame:
    """``kind, key, n, seen``: byte sequences of all texts and tokens of the texts that teach.

    ``n`` counts a key in all texts, ``seen`` only in those where ``teaches`` is true.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, budget=1 << 23):
            lines = [_line(t) for t in part.column("text").to_pylist()]
            flags = part.column("teaches").to_pylist()
            for flag in set(flags):
                some = [line for line, f in zip(lines, flags, strict=True) if f == flag]
                grams, n = np.unique(_grams(some, depth), return_counts=True)
                words: Counter = Counter()
                if flag:
                    for line in some:
                        words.update(line.split())
                    words[_END] = len(some)
                n = np.concatenate([n, np.fromiter(words.values(), np.int64, len(words))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array([_GRAM, _WORD], np.int32), [len(grams), len(words)])),
                     pa.array(np.concatenate([grams, _word_hash(words)])), pa.array(n), pa.array(n * flag)],
                    ["kind", "key", "n", "seen"])

    texts = docs.select("text", F.coalesce(teaches, F.lit(False)).alias("teaches"))
    return map_texts(texts, run, "kind int, key long, n long, seen long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _log_gamma(x: Column) -> Column:
    """Stirling's series after six steps up; exact to about 1e-9 for x of 0.5 or more."""
    z = x + 6
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _log_estimate(zeros: Column, ones: Column) -> Column:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones in a row."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi))


def _decision(i: int) -> tuple[Column, Column]:
    """The name and the outcome of the decision on bit ``i`` of the last byte in ``key``.

    A decision is named by the bits of the byte before it, after a leading 1.
    """
    return (F.shiftrightunsigned(F.col("key").bitwiseAND(F.lit(255)).bitwiseOR(F.lit(256)), 8 - i),
            F.shiftrightunsigned("key", 7 - i).bitwiseAND(F.lit(1)))


def _decisions() -> Column:
    """``prefix, bit`` of the eight decisions that make the last byte."""
    return F.inline(F.array(*[F.struct(name.alias("prefix"), bit.alias("bit")) for name, bit in map(_decision, range(8))]))


def _node(context: Column, prefix: Column) -> Column:
    return F.shiftleft(context, 8).bitwiseOR(prefix)


def weighted_levels(grams: DataFrame, depth: int = DEPTH) -> list[DataFrame]:
    """For each context length from 0: ``key, n, one, own`` of every context and decision seen.

    ``one`` is the estimate for a one, and ``own`` the weight of this node
    against all its longer contexts.  Each level is summed from the one below.
    """
    # sequences move once, by context; the eight times as many decisions are then summed where they are
    rows = grams.withColumn("context", F.shiftrightunsigned("key", 8)).repartition("context")
    level = rows.select("context", "seen", _decisions()).groupBy("context", "prefix").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("seen")).otherwise(0)).alias("zeros"),
        F.sum(F.when(F.col("bit") == 1, F.col("seen")).otherwise(0)).alias("ones"))
    level = level.select(_node(F.col("context"), F.col("prefix")).alias("key"), "zeros", "ones")
    found = []
    for d in range(depth, -1, -1):
        level = _stored(level, f"context-level-{d}")
        if d == depth:  # what follows from the counts alone is not stored
            level = level.withColumns({"weighted": _log_estimate(F.col("zeros"), F.col("ones")), "own": F.lit(1.0)})
        n = F.col("zeros") + F.col("ones")
        found.insert(0, level.select("key", n.alias("n"), ((F.col("ones") + 0.5) / (n + 1)).alias("one"), "own"))
        if d:
            level = level.groupBy(_shorter(d).alias("key")).agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer"))
            level = level.withColumn("here", _log_estimate(F.col("zeros"), F.col("ones")))
            most = F.greatest("here", "longer")
            level = level.withColumn("weighted", most + F.log(F.exp(F.col("here") - most) + F.exp(
                F.col("longer") - most)) - math.log(2))
            level = level.withColumn("own", F.exp(F.col("here") - math.log(2) - F.col("weighted"))).drop("here", "longer")
    return found


def _shorter(d: int) -> Column:
    """The node with one context byte less than a node with ``d``."""
    return F.col("key").bitwiseAND(F.lit((1 << 8 * d) - 1))


def mixed_levels(levels: list[DataFrame], kind: str = "double") -> list[DataFrame]:
    """``key, p`` for each level: the mixed probability of a one where no longer context was seen.

    ``kind`` is the number type that ``p`` is stored in.
    """
    found: list[DataFrame] = []
    for d, level in enumerate(levels):
        if d:
            level = level.withColumn("shorter", _shorter(d)).join(above, "shorter")
        else:
            level = level.withColumns({"mixed": F.lit(0.0), "left": F.lit(1.0)})
        p = (F.col("mixed") + F.col("left") * F.col("one")).cast(kind).alias("p")
        if d == len(levels) - 1:
            return [*found, _stored(level.select("key", p), f"mixed-level-{d}")]
        level = _stored(level.select(
            "key", p, (F.col("mixed") + F.col("left") * F.col("own") * F.col("one")).alias("mixed"),
            (F.col("left") * (1 - F.col("own"))).alias("left")), f"mixed-level-{d}")
        found.append(level.select("key", "p"))
        above = level.select(F.col("key").alias("shorter"), "mixed", "left")
    return found


def sequence_costs(grams: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``key, cost``: log10 probability of each sequence's last byte after the bytes before it.

    ``grams`` has ``key`` and ``seen``.  A decision without any node has probability 1/2.
    """
    depth = len(levels) - 1

    def cost(p: Column, bit: Column) -> Column:
        return F.log10(F.when(bit == 1, p).otherwise(1 - p))

    grams = grams.withColumn("context", F.shiftrightunsigned("key", 8))
    # a context has at most 255 decisions
    whole = levels[-1].groupBy(F.shiftrightunsigned("key", 8).alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("key").bitwiseAND(F.lit(255)), "p"))).alias("p"))
    seen = grams.where("seen > 0").join(whole, "context").select(
        "key", sum(cost(F.col("p")[name], bit) for name, bit in map(_decision, range(8))).alias("cost"))
    # a new sequence asks for its contexts of every length and takes the longest that was seen
    nodes = levels[0].withColumn("d", F.lit(0))
    for d in range(1, depth + 1):
        nodes = nodes.unionByName(levels[d].withColumn("d", F.lit(d)))
    contexts = F.array(*[F.struct(F.lit(d).alias("d"), _node(
        F.col("context").bitwiseAND(F.lit((1 << 8 * d) - 1)), F.col("prefix")).alias("key")) for d in range(depth + 1)])
    new = grams.where("seen = 0").select(F.col("key").alias("gram"), "context", _decisions()).select(
        "gram", "prefix", "bit", F.inline(contexts)).join(nodes, ["d", "key"], "left").groupBy("gram", "prefix", "bit").agg(
        F.max(F.when(F.col("p").isNotNull(), F.struct("d", "p"))).alias("longest"))
    new = new.groupBy(F.col("gram").alias("key")).agg(
        F.sum(cost(F.coalesce("longest.p", F.lit(0.5)), F.col("bit"))).alias("cost"))
    return seen.unionByName(new)


def _place(keys: np.ndarray, bits: int) -> np.ndarray:
    mixed = keys.view(np.uint64) * np.uint64(_MIX)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(_MIX)) >> np.uint64(64 - bits)).astype(np.int64)


def frequent_costs(costs: DataFrame, bits: int = TABLE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys and costs by place, at most ``2 ** bits``: the most frequent sequence of each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("place", pa.array(_place(batch.column("key").to_numpy(), bits)))

    placed = map_texts(costs.select("key", "n", F.col("cost").cast("float")), run, "key long, n long, cost float, place long")
    table = placed.groupBy("place").agg(F.max(F.struct("n", "key", "cost")).alias("x")).select("x.key", "x.cost").toArrow()
    keys, cost = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
    at = _place(table.column("key").to_numpy(), bits)
    keys[at], cost[at] = table.column("key").to_numpy(), table.column("cost").to_numpy()
    return keys, cost


def _count_pairs(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of an owner and a key, with how often each occurs."""
    distinct, index = np.unique(keys, return_inverse=True)
    pairs, times = np.unique(owner * max(len(distinct), 1) + index, return_counts=True)
    return pairs // max(len(distinct), 1), distinct[pairs % max(len(distinct), 1)], times


def score_texts(docs: DataFrame, teaches: Column, depth: int = DEPTH, bits: int = TABLE_BITS) -> DataFrame:
    """Score every text of ``docs`` with what the rows where ``teaches`` is true hold.

    Texts are coded as their lower-cased words with one blank between them, then
    an end mark; a null text has only the end.  Every row gives one row, also where
    ``doc_id`` is null or repeated.  Columns: ``doc_id``; ``n_tokens``
    (words and the end), ``n_known`` (of them in the training texts),
    ``train_tokens``; ``base_score``, the log10 probability under add-one word
    frequencies; ``score``, that of the context tree; ``bits_per_byte``.
    """
    spark = docs.sparkSession
    counts = _stored(corpus_counts(docs, teaches, depth), "corpus-counts")
    grams = counts.where(F.col("kind") == _GRAM).drop("kind")
    # single precision halves the largest tables and moves a score by less than a ten-millionth of itself
    levels = mixed_levels(weighted_levels(grams.where("seen > 0"), depth), "float")
    costs = sequence_costs(grams, levels).withColumn("cost", F.col("cost").cast("float"))
    costs = _stored(costs.join(grams.select("key", "n"), "key"), "sequence-costs")
    table = spark.sparkContext.broadcast(frequent_costs(costs, bits))
    words = counts.where(F.col("kind") == _WORD).select("key", "seen")
    total = words.agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = words.where(F.col("seen") * COMMON_SHARE >= total.n).orderBy("key").toArrow()
    common = spark.sparkContext.broadcast((frequent.column("key").to_numpy(), frequent.column("seen").to_numpy()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = common.value
        keys, cost = table.value
        for part in text_slices(batches):
            lines = [_line(t) for t in part.column("text").to_pylist()]
            sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
            grams = _grams(lines, depth)
            at = _place(grams, bits)
            held = keys[at] == grams
            score = np.add.reduceat(np.where(held, cost[at], 0).astype(np.float64), np.cumsum(sizes) - sizes)
            rare = np.flatnonzero(~held)
            rare_owner, rare_gram, rare_times = _count_pairs(np.searchsorted(np.cumsum(sizes), rare, "right"), grams[rare])
            tokens = [Counter(line.split()) for line in lines]
            for t in tokens:
                t[_END] = 1
            distinct = np.fromiter(map(len, tokens), np.int64, len(tokens))
            n = np.concatenate([np.fromiter(t.values(), np.int64, len(t)) for t in tokens])
            word = _word_hash(w for t in tokens for w in t)
            owner = np.repeat(np.arange(len(lines)), distinct)
            at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
            here = known[at] == word if len(known) else np.zeros(len(word), bool)
            gain = np.bincount(owner[here], n[here] * np.log10(seen[at[here]] + 1.0), len(lines)) if here.any() \
                else np.zeros(len(lines))
            count = np.bincount(owner[here], n[here], len(lines)).astype(np.int64) if here.any() \
                else np.zeros(len(lines), np.int64)
            rest, copy = ~here, part.column("copy").to_numpy()
            # one row for the document, and one for each word and byte sequence to look up
            rows = np.concatenate([np.arange(len(lines)), owner[rest], rare_owner])
            empty = np.zeros(len(rows) - len(lines))
            fill = lambda x: pa.array(np.concatenate([x, empty.astype(x.dtype)]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(copy[rows]),
                 pa.array(np.repeat(np.array([_TEXT, _WORD, _GRAM], np.int32), [len(lines), rest.sum(), len(rare_gram)])),
                 pa.array(np.concatenate([_place(np.arange(len(lines)) + 1, 63), word[rest], rare_gram])),
                 pa.array(np.concatenate([np.zeros(len(lines), np.int64), n[rest], rare_times])),
                 fill(np.bincount(owner, n, len(lines)).astype(np.int64)), fill(count), fill(gain), fill(score), fill(sizes)],
                ["doc_id", "copy", "kind", "key", "times", "n_tokens", "known", "gain", "score", "bytes"])

    # rows with equal ids and texts score alike: they are counted here and told apart again at the end
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    rows = map_texts(hashed, run, f"doc_id {kind}, copy long, kind int, key long, times long, "
                     "n_tokens long, known long, gain double, score double, bytes long")
    values = words.select(F.lit(_WORD).alias("kind"), "key", F.log10(F.col("seen") + 1.0).alias("value")).unionByName(
        costs.select(F.lit(_GRAM).alias("kind"), "key", F.col("cost").alias("value")))

    def looked_up(kind: int, value: Column) -> Column:
        return F.sum(F.when((F.col("kind") == kind) & F.col("value").isNotNull(), value).otherwise(0))

    each = F.col("times") * F.col("value")
    found = rows.join(values, ["kind", "key"], "left").groupBy("doc_id", "copy").agg(
        F.sum((F.col("kind") == _TEXT).cast("int")).cast("int").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"), (F.sum("known") + looked_up(_WORD, F.col("times"))).alias("n_known"),
        (F.sum("gain") + looked_up(_WORD, each)).alias("gain"), (F.sum("score") + looked_up(_GRAM, each)).alias("score"),
        F.sum("bytes").alias("bytes"))
    counted = {c: F.expr(f"{c} div copies") for c in ("n_tokens", "n_known", "bytes")}
    found = found.withColumns(counted | {c: F.col(c) / F.col("copies") for c in ("gain", "score")})
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        "doc_id", "n_tokens", "n_known", F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("gain") - F.col("n_tokens") * math.log10(total.n + total.v + 1)).alias("base_score"),
        "score", (-F.col("score") / math.log10(2) / F.col("bytes")).alias("bits_per_byte"))
