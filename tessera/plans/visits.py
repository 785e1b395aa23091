"""Visit reports over the ``events`` table (day, user and amount)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import relational
from tessera.sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "events")


def daily_amount(spark: SparkSession, base: str) -> DataFrame:
    """Sum of visit value per calendar day."""
    return relational.daily_amount(_events(spark, base))


def daily_user_amount(spark: SparkSession, base: str) -> DataFrame:
    """Sum per day and user, ascending by the sum."""
    return relational.daily_user_amount(_events(spark, base))


def daily_unique_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per day."""
    return relational.daily_unique_users(_events(spark, base))


DAILY_AMOUNT_SQL = """
SELECT CAST(ts AS DATE) AS day, sum(value) AS amount FROM events WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_USER_AMOUNT_SQL = """
SELECT CAST(ts AS DATE) AS day, user_id, sum(value) AS amount FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_UNIQUE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS users FROM events WHERE ts IS NOT NULL GROUP BY 1
"""
