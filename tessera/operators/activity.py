"""Sets of active users per day, stored once as bitmaps that merge into exact counts.

Users get lasting integer codes.  A day's users are bits of fixed-size bitmaps, one per
32,768 codes; the users of any range of days are the union of their bitmaps, so a week
or a month is counted without reading clicks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import next_ids
from tessera.sources.tables import written
from tessera.streaming.jobs import path_exists

CODES_SCHEMA = "app_user_id string, code int"
SETS_SCHEMA = "bucket long, users binary, day date"


def add_daily_users(active: DataFrame, folder: str) -> None:
    """Add the users of ``active`` (``app_user_id``, ``day``) to the sets stored in ``folder``.

    Stored sets are never rewritten: a day may have several, which count as their union.
    Loading a day twice, or its late clicks with another day's, is therefore safe.
    """
    spark = active.sparkSession
    codes = f"{folder}/codes"
    known = spark.read.schema(CODES_SCHEMA).parquet(codes) if path_exists(spark, codes) else spark.createDataFrame([], CODES_SCHEMA)
    active = active.where("app_user_id is not null and day is not null").select("app_user_id", "day").distinct()
    active = written(active, "active_days")
    next_ids(active, "app_user_id", known).write.mode("append").parquet(codes)
    coded = active.join(spark.read.schema(CODES_SCHEMA).parquet(codes), "app_user_id")
    sets = coded.groupBy("day", F.bitmap_bucket_number("code").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("code")).alias("users"))
    sets.write.mode("append").partitionBy("day").parquet(f"{folder}/days")


def daily_user_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bitmaps: ``day, bucket, users``."""
    return spark.read.schema(SETS_SCHEMA).parquet(f"{folder}/days")


def rolling_users(sets: DataFrame, spans: tuple = (1, 7, 30)) -> DataFrame:
    """Distinct users of the last ``spans`` days up to every day that has users, as ``users_<n>d``."""
    reach = sets.select("bucket", "users", "day", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"))
    reach = reach.select("bucket", "users", F.date_add("day", F.col("ago")).alias("day"), "ago")
    reach = reach.join(sets.select("day").distinct(), "day", "left_semi")
    merged = reach.groupBy("day", "bucket").agg(*[
        F.bitmap_count(F.expr(f"bitmap_or_agg(users) FILTER (WHERE ago < {n})")).alias(f"users_{n}d") for n in spans])
    return merged.groupBy("day").agg(*[F.sum(f"users_{n}d").alias(f"users_{n}d") for n in spans])
