import os

import pytest
from tessera.operators import activity, browsing
CLICKS = "app_user_id string, time string, offsetNum string, pos int, url string"
SITE = "https://m.example.test"


def _clicks(spark, *rows):
    return browsing.distinct_clicks(spark.createDataFrame(
        [(user, f"2026-03-{time}", "1", i, SITE + path) for i, (user, time, path) in enumerate(rows)], CLICKS))


def test_half_an_hour_ends_a_visit_and_midnight_does_not(spark):
    clicks = _clicks(spark, ("a", "01 23:45:00", "/x"), ("a", "02 00:14:59", "/y"), ("a", "02 00:44:59", "/z"),
                     ("a", "02 01:14:58", "/w"), ("b", "01 00:00:00", ""))
    got = browsing.visits(clicks).select("app_user_id", "visit", "clicks", "entry_url", "exit_url").collect()
    assert sorted(map(tuple, got)) == [
        ("a", 1, 2, SITE + "/x", SITE + "/y"), ("a", 2, 2, SITE + "/z", SITE + "/w"), ("b", 1, 1, SITE, SITE)]


def test_repeated_clicks_count_once(spark):
    row = ("a", "2026-03-01 10:00:00", "1", 0, SITE)
    clicks = browsing.distinct_clicks(spark.createDataFrame([row, row], CLICKS))
    assert browsing.visits(clicks).first().clicks == 1
    assert browsing.visits(clicks.limit(0)).count() == 0


def test_moves_follow_the_visits(spark):
    clicks = _clicks(spark, ("a", "01 10:00:00", "/item/5?ch=1"), ("a", "01 10:01:00", "/item/6"), ("a", "01 10:35:00", "/"),
                     ("a", "01 10:59:00", "/cart#top"), ("a", "01 12:00:00", "/item"))
    got = {(r.from_section, r.to_section): (r.moves, r.share) for r in browsing.section_flow(clicks).collect()}
    assert got == {("<start>", "item"): (2, 2 / 3), ("<start>", ""): (1, 1 / 3), ("item", "item"): (1, 1 / 3),
                   ("item", "<exit>"): (2, 2 / 3), ("", "cart"): (1, 1.0), ("cart", "<exit>"): (1, 1.0)}


def test_sections_of_odd_urls(spark):
    urls = spark.createDataFrame([(u,) for u in ("no url", "//host/a", "https:///a", "https://host//a", "ftp://h/ü b/c", None)], "url string")
    assert [r[0] for r in urls.select(browsing.section(urls.url)).collect()] == ["", "", "", "", "ü b", None]


def test_stored_user_sets_merge_into_exact_counts(spark, tmp_path):
    def load(*rows):
        activity.add_daily_users(
            spark.createDataFrame(rows, "app_user_id string, day string").selectExpr("app_user_id", "cast(day as date) day"), str(tmp_path))

    load(("a", "2026-03-01"), ("b", "2026-03-01"), ("a", "2026-03-02"))
    load(("c", "2026-03-08"), ("a", "2026-03-01"), ("d", "2026-03-01"))  # a day again, with late clicks
    load(("c", "2026-03-08"), (None, "2026-03-08"), ("e", None), ("a", "2026-03-31"))
    got = {str(r.day): tuple(r)[1:] for r in activity.rolling_users(activity.daily_user_sets(spark, str(tmp_path))).collect()}
    assert got == {"2026-03-01": (3, 3, 3), "2026-03-02": (1, 3, 3), "2026-03-08": (1, 2, 4), "2026-03-31": (1, 1, 2)}


def test_user_sets_span_several_bitmaps(spark, tmp_path):
    users = spark.range(70_000).selectExpr("cast(id as string) app_user_id", "date'2026-03-01' day")
    activity.add_daily_users(users, str(tmp_path))
    sets = activity.daily_user_sets(spark, str(tmp_path))
    assert sets.select("bucket").distinct().count() == 4  # code 0 has a bitmap of its own
    assert activity.rolling_users(sets).first().users_30d == 70_000
