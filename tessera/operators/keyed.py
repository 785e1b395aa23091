"""Keyed sparse tables as cell DataFrames: ``rowkey, family, qualifier, value``.

A keyed table is stored as ordinary Parquet, one row per cell, written in
key order so range and prefix scans prune row groups.  Changes are bulk
operations that take a snapshot plus a table of changes and return the new
snapshot; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_prefix_salt
from tessera.sources.tables import written

CELL_COLUMNS = ("rowkey", "family", "qualifier", "value")
# Click columns stored under other qualifier names in the keyed layout.
CLICK_QUALIFIER_RENAMES = {"time": "v_time", "fromtype": "formtype"}

#: Cells in one file of a bulk load, and the fewest worth a task.  One task sorts a file's cells, which
#: take some 50 bytes each on their way to it.
FILE_CELLS, LEAST_TASK_CELLS = 2_000_000, 50_000

#: Cells that one task writes by day.  The writer sorts them by day, at some 200 bytes each.
DAY_TASK_CELLS = 1_000_000


def click_rowkey(timestr: Column, offset: Column, user: Column, time: Column) -> Column:
    """``timestr_offsetNum_appUserId_time`` with every ``-``, blank and ``:`` removed."""
    return F.translate(F.concat_ws("_", timestr, offset, user, time), "- :", "")


def unpivot_cells(df: DataFrame, key: str, family: str, columns, renames=None, keep=()) -> DataFrame:
    """One cell per column of each row: qualifier = column name (or its rename).

    ``keep`` names columns to carry along behind the cell.
    """
    renames = renames or {}
    pairs = F.array(*[
        F.struct(F.lit(renames.get(c, c)).alias("qualifier"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return df.select(
        F.col(key).alias("rowkey"), F.lit(family).alias("family"), F.explode(pairs).alias("_c"), *keep
    ).select("rowkey", "family", "_c.qualifier", F.coalesce("_c.value", F.lit("")).alias("value"), *keep)


def click_cells(clicks_with_pos: DataFrame, click_columns, per: str | None = None,
                tasks: int | None = None) -> DataFrame:
    """Cells of the click table under family ``info``.

    Messages that share a row key overwrite each other: per key the message
    with the highest array position wins (ties broken by content, so the
    result is deterministic).  The reduction is a grouped ``max`` of a struct,
    which Spark combines map-side before the shuffle; repeated lines collapse
    there too.

    With ``per``, a column of few values such as the day, a key's cells come once for
    every value that its messages have there.  The values are gathered with the newest
    message, so that no join has to sort the many cells.  ``tasks`` deals the messages out
    by that column and key before they become cells, so that a task holds a bounded number.
    """
    key = click_rowkey(F.col("timestr"), F.col("offsetNum"), F.col("app_user_id"), F.col("time"))
    newest = (
        clicks_with_pos.withColumn("_k", key)
        .groupBy("_k")
        .agg(F.max(F.struct("pos", *click_columns)).alias("_w"), *([F.collect_set(per).alias(per)] if per else []))
        .select(F.col("_k"), *[F.col("_w").getField(c).alias(c) for c in click_columns],
                *([F.explode(per).alias(per)] if per else []))
    )
    if per and tasks:
        newest = newest.repartitionByRange(tasks, per, "_k")
    return unpivot_cells(newest, "_k", "info", click_columns, CLICK_QUALIFIER_RENAMES, [per] if per else [])


def salt_keys(cells: DataFrame) -> DataFrame:
    """Row keys prefixed with the first 3 hex digits of their MD5."""
    return cells.withColumn("rowkey", md5_prefix_salt(F.col("rowkey")))


def load_files(cells: int, cores: int, file_cells: int = FILE_CELLS) -> int:
    """How many files a bulk load of so many cells makes: enough for ``file_cells`` in each.

    A small load uses the cores there are, as long as each gets a worthwhile share.
    """
    return max(1, -(-cells // file_cells), min(cores, cells // LEAST_TASK_CELLS))


def bulk_load_sorted(cells: DataFrame, path: str, n_files: int | None = None) -> None:
    """Write cells range-partitioned by key and sorted by key, family, qualifier.

    Each output file covers a key range disjoint from the others, so a key
    range read touches few files and row groups.  The cells are first written as they
    come: finding the ranges and dealing them out would compute them twice, and
    the number of files follows from how many there are.
    """
    cells = written(cells, "unsorted_cells")
    n = n_files or load_files(cells.count(), cells.sparkSession.sparkContext.defaultParallelism)
    (
        cells.repartitionByRange(n, "rowkey")
        .sortWithinPartitions("rowkey", "family", "qualifier")
        .write.mode("errorifexists")
        .parquet(path)
    )


def from_cells(cells: DataFrame, family: str, qualifiers) -> DataFrame:
    """Wide rows: one per distinct row key of ``family``, one column per qualifier.

    A qualifier the row lacks gives NULL.  The pivot is a conditional
    aggregate grouped by key.
    """
    fam = cells.filter(F.col("family") == family)
    return fam.groupBy("rowkey").agg(*[
        F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers
    ])


def latest_puts(puts: DataFrame, order_cols) -> DataFrame:
    """One row per cell: the value of its last put, equal orders keeping the greater value."""
    value = F.coalesce("value", F.lit("")).alias("value")
    return puts.groupBy("rowkey", "family", "qualifier").agg(
        F.max(F.struct(*order_cols, value)).getField("value").alias("value"))


def latest_values(rows: DataFrame, key: str, columns, order_cols) -> DataFrame:
    """One row per key with each column's value in the key's last row, and that row's ``order_cols``.

    Rows of equal order give each column's greater value; NULL counts as the empty string.
    """
    values = [F.max(F.struct(*order_cols, F.coalesce(c, F.lit("")).alias("value"))).alias(c) for c in columns]
    last = rows.groupBy(key).agg(*values)
    return last.select(key, *[F.col(columns[0])[o].alias(o) for o in order_cols], *[F.col(c)["value"].alias(c) for c in columns])


def upsert_cells(snapshot: DataFrame, puts: DataFrame, order_cols) -> DataFrame:
    """Last write wins per cell; cells without puts keep their snapshot value.

    Both inputs carry the cell columns and the ``order_cols``; per (rowkey,
    family, qualifier) the value with the greatest order wins, equal orders
    keeping the greater value.  NULL values are stored as the empty string.
    One shuffle on the cell key with map-side combining, so a heavy row key
    sends one partial row per map task.
    """
    cols = list(CELL_COLUMNS) + list(order_cols)
    both = snapshot.select(*cols).unionByName(puts.select(*cols))
    both = both.withColumn("value", F.coalesce("value", F.lit("")))
    return (
        both.groupBy("rowkey", "family", "qualifier")
        .agg(F.max(F.struct(*order_cols, "value")).getField("value").alias("value"))
    )


def get_rows(cells: DataFrame, keys: DataFrame, family: str, qualifiers) -> DataFrame:
    """One row per distinct key with the chosen qualifiers (NULL when absent).

    Cells are first cut down to the wanted keys, family and qualifiers by a
    semi join, then pivoted, then attached to the key table.
    """
    k = keys.select("rowkey").distinct()
    wanted = cells.filter((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    wanted = wanted.join(k, "rowkey", "left_semi")
    wide = from_cells(wanted, family, qualifiers)
    return k.join(wide, "rowkey", "left")


def scan_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= rowkey < stop`` in byte order (open ends allowed)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("rowkey") >= start)
    if stop is not None:
        cond = cond & (F.col("rowkey") < stop)
    return cells.filter(cond)


def scan_regex(cells: DataFrame, pattern: str, start: str | None = None,
               stop: str | None = None) -> DataFrame:
    """Cells whose key matches ``pattern`` anywhere, optionally in a key range."""
    return scan_range(cells, start, stop).filter(F.col("rowkey").rlike(pattern))


def scan_substring(cells: DataFrame, text: str, family: str, qualifier: str) -> DataFrame:
    """One column's values for keys containing ``text``, ignoring case."""
    return cells.filter(
        F.lower(F.col("rowkey")).contains(text.lower())
        & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    ).select("rowkey", "value")


def keys_with_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Distinct keys starting with ``prefix`` (taken literally)."""
    return cells.filter(F.col("rowkey").startswith(prefix)).select("rowkey").distinct()


def scan_page(cells: DataFrame, pattern: str, n: int, start: str | None = None,
              stop: str | None = None) -> DataFrame:
    """All cells of the first ``n`` matching rows in key order (all if ``n <= 0``).

    The pattern is applied before the limit and the limit is global: the
    distinct keys go through a top-n (each partition keeps ``n``), and the
    cells are fetched by a semi join on those keys.
    """
    matched = scan_regex(cells, pattern, start, stop)
    if n <= 0:
        return matched
    keys = matched.select("rowkey").distinct().orderBy("rowkey").limit(n)
    return matched.join(keys, "rowkey", "left_semi")


def last_row(cells: DataFrame, pattern: str) -> DataFrame:
    """All cells of the greatest matching key (by byte order, not write time)."""
    matched = cells.filter(F.col("rowkey").rlike(pattern))
    top = matched.agg(F.max("rowkey").alias("rowkey"))
    return matched.join(F.broadcast(top), "rowkey", "left_semi")


def increment_counters(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """New counter values: old value (0 if absent) plus the sum of its deltas.

    ``counters`` has the cell key and a numeric ``value``; ``deltas`` the cell
    key and a signed ``amount``.  Union then grouped sum: one shuffle,
    combined map-side, equivalent to a full outer join with defaults.
    """
    key = ["rowkey", "family", "qualifier"]
    old = counters.select(*key, F.col("value").cast("bigint").alias("amount"))
    new = deltas.select(*key, F.col("amount").cast("bigint").alias("amount"))
    return old.unionByName(new).groupBy(*key).agg(F.sum("amount").alias("value"))


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells of every row not listed in ``keys``."""
    return cells.join(keys.select("rowkey").distinct(), "rowkey", "left_anti")


def delete_cells(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Cells not matched by a target (rowkey, family, qualifier).

    A NULL qualifier in a target removes the row's whole family.  The targets are
    gathered per row and family, so one join finds both kinds and the cells, the larger
    table by far, are shuffled once.
    """
    # a row has no more distinct targets than its family has qualifiers
    gone = targets.groupBy("rowkey", "family").agg(
        F.collect_set("qualifier").alias("_gone"), F.max(F.col("qualifier").isNull()).alias("_whole"))
    hit = F.col("_whole") | F.array_contains("_gone", F.col("qualifier"))
    return cells.join(gone, ["rowkey", "family"], "left").filter(~F.coalesce(hit, F.lit(False))).drop("_gone", "_whole")


def delete_matching(cells: DataFrame, text: str) -> DataFrame:
    """Cells of rows whose key does not contain ``text``, ignoring case."""
    return cells.filter(~F.lower(F.col("rowkey")).contains(text.lower()))


def archive_rejects(rejects: DataFrame, as_of: str) -> DataFrame:
    """Each distinct reject as cells ``info:wrong_value`` (JSON) and ``info:date``.

    The key is a SHA-256 of the record, so reruns give the same keys and
    identical rejects share one key.
    """
    rec = F.struct("offsetNum", "pos", "reason", "raw")
    keyed = rejects.select(
        F.sha2(F.to_json(F.struct("offsetNum", "pos", "raw")), 256).alias("rowkey"),
        F.to_json(rec, {"ignoreNullFields": "false"}).alias("wrong_value"),
    ).distinct()
    keyed = keyed.withColumn("date", F.lit(as_of))
    return unpivot_cells(keyed, "rowkey", "info", ["wrong_value", "date"])
