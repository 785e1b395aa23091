"""Text, delimited, CSV, JSON-lines and vector readers and writers.

Delimited text is split with ``split(value, sep, -1)`` so trailing empty
fields are kept and nothing is quoted; fields bind to names by position and
convert with ``try_cast`` (a field that does not convert becomes NULL).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAB = "\t"
SOH = "\u0001"


def _split(c: Column, sep: str) -> Column:
    return F.split(c, re.escape(sep), -1)


def read_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Text lines as ``value`` (plus the source file ``path`` if asked)."""
    df = spark.read.text(path)
    if with_path:
        df = df.select("value", F.col("_metadata.file_path").alias("path"))
    return df


def read_daily_lines(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """Lines of all files in ``folder`` whose names end in ``.{day}``, with their ``path``.

    No other file is opened; a day without a file gives no rows.
    """
    path = f"{folder.rstrip('/')}/*.{day}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(hpath):
        return spark.createDataFrame([], "value string, path string")
    return read_lines(spark, path, with_path=True)


def split_fields(df: DataFrame, col: str, sep: str, names, types=None, keep=()) -> DataFrame:
    """Split a line column on ``sep`` and bind fields by position.

    ``types`` maps names to Spark type strings; unconvertible fields become
    NULL, missing fields NULL.
    """
    types = types or {}
    parts = _split(F.col(col), sep)
    cols = []
    for i, n in enumerate(names):
        v = F.get(parts, i)
        t = types.get(n, "string")
        cols.append((v if t == "string" else v.try_cast(t)).alias(n))
    return df.select(*keep, *cols)


def lines_to_table(df: DataFrame, col: str, sep: str, schema: str | T.StructType, keep=()) -> DataFrame:
    """Delimited lines to typed columns under a declared schema (by position)."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    return split_fields(df, col, sep, [f.name for f in st.fields],
                        {f.name: f.dataType.simpleString() for f in st.fields}, keep)


def read_delimited(spark: SparkSession, path: str, sep: str, names, types=None) -> DataFrame:
    """Headerless delimited text files bound to ``names``."""
    return split_fields(read_lines(spark, path), "value", sep, names, types)


def read_mixed_delimited(spark: SparkSession, path: str, names, types=None) -> DataFrame:
    """Per line: split on tab when the line has one, else on ``\\001``."""
    lines = read_lines(spark, path)
    parts = F.when(F.col("value").contains(TAB), _split(F.col("value"), TAB)).otherwise(
        _split(F.col("value"), SOH))
    types = types or {}
    cols = []
    for i, n in enumerate(names):
        v = F.get(parts, i)
        t = types.get(n, "string")
        cols.append((v if t == "string" else v.try_cast(t)).alias(n))
    return lines.select(*cols)


def delimited_line(df: DataFrame, sep: str) -> Column:
    """All columns joined by ``sep``, NULLs as empty fields (nothing is skipped)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str, mode: str = "errorifexists") -> None:
    """Write rows as headerless delimited text, trailing empty fields kept."""
    df.select(delimited_line(df, sep).alias("value")).write.mode(mode).text(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """CSV with a header line, columns bound by position to a declared schema.

    The header's names are ignored (``enforceSchema``); empty fields read as
    NULL.
    """
    return (
        spark.read.option("header", True).option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE").schema(schema).csv(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """One JSON object per line; with no schema, the schema is inferred
    (whole numbers as bigint, other numbers as double, keys unioned)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_vector_lines(df: DataFrame, col: str = "value", keep=()) -> DataFrame:
    """Lines ``label,f1 f2 ...`` or bare ``f1 f2 ...`` to ``label`` and ``features``.

    A line with a comma is labelled; a bare line gives a NULL label.
    """
    c = F.col(col)
    labelled = c.contains(",")
    label = F.when(labelled, F.substring_index(c, ",", 1).try_cast("double"))
    body = F.when(labelled, F.substring_index(c, ",", -1)).otherwise(c)
    feats = F.transform(F.split(F.trim(body), " +"), lambda x: x.try_cast("double"))
    return df.select(*keep, label.alias("label"), feats.alias("features"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM text (``label i:v ...``, 1-based indices) as label and a dense array."""
    from pyspark.ml.functions import vector_to_array

    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))
