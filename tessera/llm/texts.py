"""Shared pieces of the text operators: Arrow batches, ASCII folding, stable splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_path, ship_package

#: The ASCII blanks that separate words: space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                budget: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``budget`` bytes of text.

    A row is never cut, so one longer text makes a run of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + budget, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def store(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs no recomputation of the steps before.
    """
    spark: SparkSession = df.sparkSession
    path = new_path(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
