"""Relational building blocks: purges, joins, grouped reports and dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate ``totals`` to every row of ``df``.

    The one-row side is broadcast under a constant key, so this is a
    broadcast hash join of bounded size, never a shuffle or a pair explosion.
    """
    k = "__one"
    return (
        df.withColumn(k, F.lit(1))
        .join(F.broadcast(totals.withColumn(k, F.lit(1))), k)
        .drop(k)
    )


def purge_rows(df: DataFrame, col: str, values: list) -> DataFrame:
    """``df`` without rows whose ``col`` equals one of ``values`` exactly.

    NULLs in ``col`` never match and stay; duplicates stay.  The value list is
    a literal set tested in the scan's projection.
    """
    if not values:
        return df
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(*values))


def purge_rows_by_table(df: DataFrame, col: str, values: DataFrame) -> DataFrame:
    """``df`` without rows whose ``col`` occurs in the one-column table ``values``."""
    v = values.select(F.col(values.columns[0]).alias(col)).distinct()
    return df.join(v, col, "left_anti")


def left_join_padded(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left outer join; unmatched left rows get NULLs for the right columns."""
    return left.join(right, on, "left")


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per distinct ``label`` value (NULL its own class) with the total."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return attach_totals(per, total)


def daily_amount(visits: DataFrame, ts: str = "ts", value: str = "value") -> DataFrame:
    """Sum of ``value`` per calendar day of ``ts`` (NULL ts rows form no day)."""
    return (
        visits.filter(F.col(ts).isNotNull())
        .groupBy(F.to_date(ts).alias("day"))
        .agg(F.sum(value).alias("amount"))
    )


def daily_user_amount(visits: DataFrame, ts: str = "ts", user: str = "user_id",
                      value: str = "value") -> DataFrame:
    """Sum per day and user, ordered by the sum (NULLs first), day and user."""
    out = (
        visits.filter(F.col(ts).isNotNull())
        .groupBy(F.to_date(ts).alias("day"), F.col(user).alias(user))
        .agg(F.sum(value).alias("amount"))
    )
    return out.orderBy(F.col("amount").asc_nulls_first(), "day", F.col(user).asc_nulls_first())


def daily_unique_users(visits: DataFrame, ts: str = "ts", user: str = "user_id") -> DataFrame:
    """Exact distinct non-null users per day.

    Grouping first by (day, user) and then counting keeps the distinct step
    a plain two-stage aggregation with map-side combining.
    """
    pairs = (
        visits.filter(F.col(ts).isNotNull())
        .select(F.to_date(ts).alias("day"), F.col(user))
    )
    return pairs.distinct().groupBy("day").agg(F.count(user).alias("users"))


def word_count(texts: DataFrame, col: str = "text", sep: str = " ") -> DataFrame:
    """Counts of pieces split on every single ``sep``, most frequent first."""
    words = texts.select(F.explode(F.split(F.col(col), _regex_literal(sep), -1)).alias("word"))
    return (
        words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("word").asc())
    )


def value_at_rank(df: DataFrame, keys: list, value: str, rank, block: int) -> DataFrame:
    """Per group of ``keys``, the integer ``value`` that holds a rank in ascending order.

    ``rank`` turns the column of the group's row count into the rank, from 1; a group
    without that rank gives no row.  Exact without sorting a group: blocks of ``block``
    consecutive values are counted, and only the block that holds the rank is ordered.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_block", F.floor(F.col(value) / block))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_block")).alias("_upto")
    blocks = counts.groupBy(*keys, "_block").agg(F.sum("_n").alias("_n")).select(
        *keys, "_block", "_n", upto, rank(F.sum("_n").over(group)).alias("_rank"))
    hit = blocks.filter("_rank > _upto - _n and _rank <= _upto").select(
        *keys, "_block", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_left"))
    inside = counts.join(hit, [*keys, "_block"]).withColumn("_upto", F.sum("_n").over(group.orderBy(value)))
    return inside.filter("_upto >= _left").groupBy(*keys).agg(F.min(value).alias(value))


def join_with_hubs(rows: DataFrame, groups: DataFrame, key: str, size: str = "n", hubs: int = 1000) -> DataFrame:
    """Inner-join ``groups``, which has one row per ``key`` and its number of ``rows`` as ``size``.

    The ``hubs`` largest groups are broadcast, so none of them gathers its rows in one task;
    every other group has at most a 1/``hubs`` part of all rows.  ``rows`` is read twice.
    """
    largest = F.broadcast(groups.orderBy(F.desc(size)).limit(hubs))
    rest = rows.join(largest.select(key), key, "left_anti").join(groups, key)
    return rows.join(largest, key).unionByName(rest)


def _regex_literal(s: str) -> str:
    import re

    return re.escape(s)


def numeric_profile(values: DataFrame, col: str, what: str) -> DataFrame:
    """Count, mean, population deviation, min and max of distinct ``col`` values."""
    d = values.select(col).distinct()
    return d.agg(
        F.lit(what).alias("what"),
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_pop(col).alias("sd"),
        F.min(col).cast("bigint").alias("lo"),
        F.max(col).cast("bigint").alias("hi"),
    )


# Hash buckets of the id dictionary.  Fixed, so codes never depend on
# cluster settings; large enough that each bucket's window stays small.
ID_BUCKETS = 1024


def encode_ids(df: DataFrame, col: str, code: str = "code", buckets: int = ID_BUCKETS) -> DataFrame:
    """A dense, repeatable integer code 0..n-1 for every distinct ``col`` value.

    Values are spread over ``buckets`` by an MD5 prefix; inside a bucket they
    are numbered in order, and each bucket starts after the sizes of the
    buckets before it.  Windows run per bucket, never over the whole table,
    and only the ``buckets``-row size table is numbered globally.
    """
    d = df.select(F.col(col)).filter(F.col(col).isNotNull()).distinct()
    b = (F.conv(F.substring(F.md5(F.col(col).cast("string")), 1, 6), 16, 10).cast("bigint") % buckets)
    d = d.withColumn("_b", b.cast("int"))
    ranked = d.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_b", "_start")
    return ranked.join(F.broadcast(starts), "_b").select(
        col, (F.col("_start") + F.col("_r") - 1).cast("int").alias(code)
    )


def next_ids(df: DataFrame, col: str, known: DataFrame, code: str = "code") -> DataFrame:
    """Codes for the ``col`` values that the dictionary ``known`` lacks, from its greatest code on."""
    new = encode_ids(df.join(known.select(col), col, "left_anti"), col, code)
    last = known.agg(F.coalesce(F.max(code), F.lit(-1)).alias("_last"))
    return attach_totals(new, last).select(col, (F.col(code) + F.col("_last") + 1).cast("int").alias(code))


def lookup_titles(df: DataFrame, dim: DataFrame, key: str, title: str = "title",
                  default: str | None = "") -> DataFrame:
    """One title per key from a dimension; unknown keys give ``default``."""
    d = dim.select(key, title).dropDuplicates([key])
    out = df.join(d, key, "left")
    if default is not None:
        out = out.withColumn(title, F.coalesce(F.col(title), F.lit(default)))
    return out


def export_ranked_lists(recs: DataFrame, user: str = "user", rank: str = "rank",
                        item: str = "title", style: int = 2, item_id: str | None = None) -> DataFrame:
    """One text line per user with the items in rank order, sorted by user.

    Style 2: ``user:title1,title2,...``.  Style 1: ``(user,id:title,...)``.
    Each user's list is bounded by the recommendation count, so collecting
    it per user is safe.
    """
    if style == 1:
        piece = F.concat_ws(":", F.col(item_id).cast("string"), F.col(item))
    else:
        piece = F.col(item)
    lists = recs.groupBy(user).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), piece.alias("p")))).alias("_l")
    )
    joined = F.array_join(F.transform("_l", lambda s: s["p"]), ",")
    if style == 1:
        line = F.concat(F.lit("("), F.col(user), F.lit(","), joined, F.lit(")"))
    else:
        line = F.concat(F.col(user), F.lit(":"), joined)
    return lists.select(user, line.alias("line")).orderBy(user)


def distinct_titles_of(ratings: DataFrame, users: list, dim: DataFrame,
                       user: str = "user", key: str = "movie_id", title: str = "title") -> DataFrame:
    """Distinct (user, title) rated by the chosen users; unknown ids drop out."""
    chosen = ratings.filter(F.col(user).isin(*users)).select(user, key)
    return chosen.join(dim.select(key, title), key, "inner").select(user, title).distinct()
