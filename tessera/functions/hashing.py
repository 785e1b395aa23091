"""Hash-based, repeatable sampling and key salting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(seed: int | str, key: Column) -> Column:
    """A number in [0, 1) from the key alone: the first 8 hex digits of
    ``md5("<seed>:<key>")`` read as an unsigned integer, over 2^32.

    Rows with equal keys always get equal fractions, so thresholds on it give
    splits and samples that repeat across runs and partitionings.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def md5_prefix_salt(key: Column, width: int = 3) -> Column:
    """Key prefixed with the first ``width`` hex digits of its MD5, spreading
    sequential keys evenly over a range-partitioned key space."""
    return F.concat(F.substring(F.md5(key), 1, width), key)
