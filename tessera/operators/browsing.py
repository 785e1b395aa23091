"""Visits of app users, and the paths they take between sections of the site.

A visit ends at a pause of half an hour.  Time is cut into slots of the same length:
all clicks of a user in one slot then belong to one visit, so clicks are reduced to a
row per user and slot before anything is put in order, and a user with a third of all
clicks costs 48 rows a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.times import text_to_instant
from tessera.operators.users import TIME_FORMAT

#: Seconds without a click after which the next click opens a new visit.
PAUSE = 1800
START, EXIT = "<start>", "<exit>"
#: What tells two clicks of a user apart, in the order that clicks follow each other.
CLICK_ORDER = ("time", "offsetNum", "pos", "url")


def _seconds(time: Column) -> Column:
    return F.unix_seconds(text_to_instant(time, TIME_FORMAT))


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Each click of a user once, with its time ``slot``; repeated log lines fall together."""
    slot = F.floor(_seconds(F.col("time")) / PAUSE)
    return clicks.select("app_user_id", *CLICK_ORDER).distinct().withColumn("slot", slot)


def _slots(clicks: DataFrame) -> DataFrame:
    """First and last click of every user and slot, and whether the slot ``opens`` a visit."""
    click = F.struct(*CLICK_ORDER)
    slots = clicks.groupBy("app_user_id", "slot").agg(
        F.min(click).alias("first"), F.max(click).alias("last"), F.count("*").alias("clicks"))
    before = F.lag("last").over(Window.partitionBy("app_user_id").orderBy("slot"))
    pause = _seconds(F.col("first.time")) - _seconds(F.col("before.time"))
    return slots.withColumn("before", before).withColumn("opens", F.coalesce(pause >= PAUSE, F.lit(True)))


def visits(clicks: DataFrame) -> DataFrame:
    """One row per visit from :func:`distinct_clicks`: its number, times, clicks, entry and exit page."""
    order = Window.partitionBy("app_user_id").orderBy("slot")
    numbered = _slots(clicks).withColumn("visit", F.sum(F.col("opens").cast("int")).over(order).cast("int"))
    found = numbered.groupBy("app_user_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"))
    return found.select(
        "app_user_id", "visit",
        text_to_instant(F.col("first.time"), TIME_FORMAT).alias("started"),
        text_to_instant(F.col("last.time"), TIME_FORMAT).alias("ended"),
        "clicks", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def section(url: Column) -> Column:
    """First segment of a URL's path as written; empty without a path or where ``url`` is no absolute URL."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+/([^/?#]*)", 1)


def section_flow(clicks: DataFrame) -> DataFrame:
    """Moves between sections within visits, from :func:`distinct_clicks`, which is read twice.

    Moves inside a slot are counted from its ordered clicks, those between slots from the
    slots' first and last clicks.
    """
    inside = Window.partitionBy("app_user_id", "slot").orderBy(*CLICK_ORDER)
    steps = clicks.select(F.lag(section(F.col("url"))).over(inside).alias("from_section"),
                          section(F.col("url")).alias("to_section")).where("from_section is not null")

    def move(origin: Column, target: Column) -> Column:
        return F.struct(origin.alias("from_section"), target.alias("to_section"))

    first, last = section(F.col("first.url")), section(F.col("last.url"))
    closes = F.coalesce(F.lead("opens").over(Window.partitionBy("app_user_id").orderBy("slot")), F.lit(True))
    moves = F.array(
        move(F.when(F.col("opens"), F.lit(START)).otherwise(section(F.col("before.url"))), first),
        F.when(F.col("closes"), move(last, F.lit(EXIT))))
    between = _slots(clicks).withColumn("closes", closes).select(F.explode(moves).alias("m")).where("m is not null")
    counts = steps.unionByName(between.select("m.*")).groupBy("from_section", "to_section").agg(F.count("*").alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_section")))
