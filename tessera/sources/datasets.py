"""Dataset maintenance: snapshots, increments, compaction, inventories, catalog loads.

A job never overwrites the path it reads: new snapshots go to new paths,
daily outputs replace only the partitions they write (dynamic partition
overwrite), and increments append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Write ``df`` partitioned, replacing only the partitions present in ``df``.

    A rerun of a day rewrites that day's partition and leaves the others, so
    output never doubles.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def empty_partitions(like: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions ``column=value`` by empty ones with the other columns of ``like``."""
    none = like.drop(column).limit(0)
    for value in values:
        none.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def append_increment(delta: DataFrame, master_path: str) -> None:
    """Append a run's rows to a cumulative dataset, keeping duplicates."""
    delta.write.mode("append").parquet(master_path)


def compact_dataset(spark: SparkSession, src: str, dst: str, n_files: int,
                    partition_by=()) -> None:
    """Rewrite a dataset as at most ``n_files`` files per partition, rows unchanged.

    Rows are hash-distributed over ``(partition, bucket)`` with ``n_files``
    buckets per partition, so each partition's rows land in at most
    ``n_files`` tasks, each writing one file for it; partitions still spread
    over the whole cluster.  The source is only read.
    """
    df = spark.read.parquet(src)
    cols = list(partition_by)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n_files))
    if cols:
        out = df.repartition(*[F.col(c) for c in cols], bucket)
        out.write.partitionBy(*cols).parquet(dst)
    else:
        df.repartition(n_files).write.parquet(dst)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file under ``root`` (recursively) with size and modified time.

    File contents are not read.  Marker and hidden files (``_SUCCESS``,
    ``.crc``) are included, which Spark's data-file listing would skip, so
    the listing comes from the Hadoop file system API, as file indexes do.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if checksummed.isInstance(fs):
        # a checksumming file system hides its own .crc files
        fs = fs.getRawFileSystem()
    it = fs.listFiles(path, True)
    rows = []
    while it.hasNext():
        st = it.next()
        rows.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("size", T.LongType()),
        T.StructField("_ms", T.LongType()),
    ])
    df = spark.createDataFrame(rows, schema)
    return df.select("path", "size", F.timestamp_millis("_ms").alias("modified"))


def load_table(spark: SparkSession, table: str, schema_ddl: str, location: str, rows: DataFrame) -> DataFrame:
    """Create the catalog table if needed (Parquet at ``location``) and append ``rows``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION '{location}'")
    rows.write.insertInto(table, overwrite=False)
    return spark.table(table)
