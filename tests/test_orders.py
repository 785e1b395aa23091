import os

import pytest

from conftest import assert_same_rows, duck
from tessera.plans import orders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_report_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(orders.order_user_base(spark, base), duck(base).execute(orders.ORDER_USERS_SQL).fetchall())


def test_repeated_order_keys_count_items_once(spark):
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "c_custkey long, c_name string")
    bought = spark.createDataFrame([(10, 1, 5.0), (10, 1, 7.0), (10, 2, None), (None, 2, 1.0), (11, None, 9.0)],
                                   "o_orderkey long, o_custkey long, o_totalprice double").selectExpr("*", "timestamp'2026-03-01' o_orderdate")
    items = spark.createDataFrame([(10, "R"), (10, "r"), (None, "R"), (11, "R")], "l_orderkey long, l_returnflag string")
    got = orders.customer_orders(customers, bought, items).drop("first_order", "last_order").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(1, "a", 2, 12.0, 2, 1), (2, "b", 2, 1.0, 2, 1), (None, "c", 0, 0.0, 0, 0)]
