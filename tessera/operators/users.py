"""App-user reports over the click log: the user table, retention and the purchase funnel.

All take user clicks: one row per click of a known app user, old messages carrying
the app user that their legacy id is mapped to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.times import text_to_instant
from tessera.operators import logs

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def user_clicks(lines: DataFrame, app_users: DataFrame, fields: tuple = ("fromtype", "event")) -> DataFrame:
    """``app_user_id``, ``time`` and other ``fields`` of every click that has an app user.

    ``time`` is text in UTC, whose order is the order of time.
    """
    extra = [f for f in ("time", *fields) if f not in ("timestr", "offsetNum", "pos", "fromtype")]
    messages = logs.messages_with_legacy_id(lines, fields=tuple(extra))
    known = logs.backfill_user_id(messages, app_users).filter(F.col("app_user_id") != "")
    return known.select("app_user_id", "time", *fields)


def _day():
    return F.substring("time", 1, 10).cast("date")


def active_days(clicks: DataFrame) -> DataFrame:
    """Every user and calendar day (UTC) with a click."""
    return clicks.select("app_user_id", _day().alias("day")).distinct()


def user_base(clicks: DataFrame, app_users: DataFrame) -> DataFrame:
    """One row per app user found in the clicks or in the mapping table.

    Clicks are counted per user and day first, so a heavy user adds one row per
    day and task to the shuffle.
    """
    daily = clicks.groupBy("app_user_id", _day().alias("day")).agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"),
        F.min(F.when(F.col("event") == "login", F.col("time"))).alias("login"))
    active = daily.groupBy("app_user_id").agg(
        F.sum("n").alias("clicks"), F.count("*").alias("active_days"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("login").alias("login"))
    mapped = app_users.filter(F.col("app_user_id") != "").select("app_user_id", "user_id").distinct()
    legacy = mapped.groupBy("app_user_id").agg(F.count("user_id").alias("legacy_ids"))
    return active.join(legacy, "app_user_id", "full").select(
        "app_user_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("legacy_ids", "clicks", "active_days")],
        *[text_to_instant(F.col(c), TIME_FORMAT).alias(name)
          for c, name in (("first", "first_seen"), ("last", "last_seen"), ("login", "first_login"))])


def user_retention(clicks: DataFrame) -> DataFrame:
    """Users of each first active day who are active again so many days later."""
    # a user's set holds one entry per calendar day, however many clicks there are
    users = clicks.groupBy("app_user_id").agg(F.collect_set(_day()).alias("days"))
    active = users.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    sizes = active.groupBy("cohort", F.date_diff("day", "cohort").alias("day_offset")).agg(F.count("*").alias("users"))
    return sizes.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("cohort")))


def purchase_funnel(clicks: DataFrame) -> DataFrame:
    """Per day and platform, users who viewed a page, then added to the cart, then paid.

    Steps follow each other within the day and platform; the same second counts as in order.
    """
    def at(event):
        return F.when(F.col("event") == event, F.col("time"))

    # times are whole seconds of one day, which bounds the set of cart times
    steps = clicks.groupBy(_day().alias("day"), "fromtype", "app_user_id").agg(
        F.min(at("page_view")).alias("view"), F.collect_set(at("add_cart")).alias("carts"), F.max(at("pay")).alias("pay"))
    cart = F.array_min(F.filter("carts", lambda t: t >= F.col("view")))
    return steps.withColumn("cart", cart).groupBy("day", "fromtype").agg(
        F.count("view").alias("viewed"), F.count("cart").alias("carted"),
        F.count_if(F.col("pay") >= F.col("cart")).alias("paid"))
