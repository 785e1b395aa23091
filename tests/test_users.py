import os

import pytest
from tessera.ml import purchases
from tessera.operators import users
CLICKS = "app_user_id string, time string, fromtype string, event string"


def test_funnel_steps_keep_their_order_day_and_platform(spark):
    clicks = spark.createDataFrame([
        ("same second", "2026-03-01 10:00:00", "H5", "pay"),
        ("same second", "2026-03-01 10:00:00", "H5", "add_cart"),
        ("same second", "2026-03-01 10:00:00", "H5", "page_view"),
        ("cart first", "2026-03-01 09:00:00", "H5", "add_cart"),
        ("cart first", "2026-03-01 10:00:00", "H5", "page_view"),
        ("cart first", "2026-03-01 11:00:00", "H5", "pay"),
        ("next day", "2026-03-01 23:59:59", "H5", "page_view"),
        ("next day", "2026-03-02 00:00:00", "H5", "add_cart"),
        ("other platform", "2026-03-01 12:00:00", "ios", "add_cart"),
    ], CLICKS)
    got = {(str(r.day), r.fromtype): (r.viewed, r.carted, r.paid) for r in users.purchase_funnel(clicks).collect()}
    assert got == {("2026-03-01", "H5"): (3, 1, 1), ("2026-03-02", "H5"): (0, 0, 0), ("2026-03-01", "ios"): (0, 0, 0)}


def test_forecast_signals_stop_at_the_cutoff(spark):
    clicks = spark.createDataFrame([
        ("a", "2026-03-07 23:59:59", "H5", "page_view"), ("a", "2026-03-08 00:00:00", "H5", "pay"),
        ("b", "2026-03-01 00:00:00", "H5", "add_cart"), ("b", "2026-03-15 00:00:00", "H5", "pay"),
        ("late", "2026-03-08 00:00:00", "H5", "page_view"),
    ], CLICKS)
    rows = purchases.purchase_candidates(clicks, "2026-03-08").select(
        "app_user_id", "browses", "cart_adds", "payments", "recent_clicks", "label").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 0, 0, 1, 1.0), ("b", 0, 1, 0, 0, 0.0)]
