"""Stored cell tables, dealt into buckets by row key.

A keyed table is large and its daily changes are small.  In a table stored in buckets
all cells of a row lie in one bucket, sorted, and Spark knows it.  An upsert or a
delete then moves only the changes to the buckets; the stored cells are read, merged
and written again where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keyed
from tessera.sources.tables import written

#: Bytes of stored cells that one bucket should hold.
BUCKET_BYTES = 256 << 20


def bucket_count(data_bytes: int) -> int:
    """How many buckets a table of so many bytes needs."""
    return max(8, -(-data_bytes // BUCKET_BYTES))


def save_cells(cells: DataFrame, table: str, path: str, buckets: int, dealt: bool = False) -> DataFrame:
    """Store ``cells`` at ``path`` as the new catalog table ``table`` and return it.

    ``dealt`` says that the rows already lie in ``buckets`` partitions by row key, as the
    results of :func:`upsert` and :func:`delete_rows` do.
    """
    rows = cells if dealt else cells.repartition(buckets, "rowkey")
    rows.write.format("parquet").bucketBy(buckets, "rowkey").sortBy("rowkey").option("path", path).saveAsTable(table)
    return cells.sparkSession.table(table)


def buckets_of(spark: SparkSession, table: str) -> int:
    """The number of buckets that ``table`` is stored in."""
    found = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    if found is None:
        raise ValueError(f"{table} is not stored in buckets")
    return int(found.data_type)


def upsert(spark: SparkSession, table: str, puts: DataFrame, order_cols: list[str]) -> DataFrame:
    """The cells of ``table`` after ``puts``: per cell the last write wins.

    Stored cells count as older than any put.  ``puts`` has the cell columns and
    ``order_cols``; they are first reduced to one row per cell and written, so a key with
    very many puts sends few rows to its bucket.
    """
    latest = written(keyed.latest_puts(puts, order_cols), "latest_puts")
    kept = delete_cells(spark, table, latest)
    return kept.unionByName(latest.repartition(buckets_of(spark, table), "rowkey"))


def delete_rows(spark: SparkSession, table: str, keys: DataFrame) -> DataFrame:
    """The cells of ``table`` without the rows in ``keys``."""
    gone = keys.select("rowkey").distinct().repartition(buckets_of(spark, table), "rowkey")
    return keyed.delete_rows(spark.table(table), gone)


def delete_cells(spark: SparkSession, table: str, targets: DataFrame) -> DataFrame:
    """The cells of ``table`` not matched by a target; one without a qualifier removes the row's family."""
    wanted = targets.select("rowkey", F.struct("family", "qualifier").alias("target")).distinct()
    # a row has no more distinct targets than it has families and qualifiers
    gone = wanted.groupBy("rowkey").agg(F.collect_set("target").alias("gone")).repartition(
        buckets_of(spark, table), "rowkey")
    hit = F.exists("gone", lambda t: (t["family"] == F.col("family")) & (
        t["qualifier"].isNull() | (t["qualifier"] == F.col("qualifier"))))
    return spark.table(table).join(gone, "rowkey", "left").where(~F.coalesce(hit, F.lit(False))).drop("gone")
