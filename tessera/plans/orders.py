"""Order report over ``customer``, ``orders`` and ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_path
from tessera.sources.tables import read_table


def customer_orders(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per customer with their orders, amount, items, returned items and first and last order.

    Items are counted per order and orders per customer before each join, so no join
    repeats an order's amount and a large customer costs one row per task.  An order key
    found on several rows of a customer counts its items once.
    """
    per_order = items.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("items"), F.count_if(F.col("l_returnflag") == "R").alias("returned"))
    owned = orders.where("o_custkey is not null").groupBy("o_orderkey", "o_custkey").agg(
        F.count("*").alias("orders"), F.sum("o_totalprice").alias("amount"),
        F.min("o_orderdate").alias("first_order"), F.max("o_orderdate").alias("last_order"))
    sums = owned.join(per_order, "o_orderkey", "left").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        *[F.sum(c).alias(c) for c in ("orders", "amount", "items", "returned")],
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))
    found = customers.select("c_custkey", "c_name").join(sums, "c_custkey", "left")
    return found.select(
        "c_custkey", "c_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "amount", "items", "returned")],
        "first_order", "last_order")


def load_order_users(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Write the report to the folder ``table``, in place of the earlier one, and read it back."""
    customers, items = read_table(spark, base, "customer"), read_table(spark, base, "lineitem")
    orders = read_table(spark, base, "orders", utc_wall_clock=True)
    customer_orders(customers, orders, items).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def order_user_base(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer with what they ordered and returned, and when."""
    return load_order_users(spark, base, new_path(spark, "order_users"))


ORDER_USERS_SQL = """
WITH i AS (SELECT o_custkey, count(*) AS items, count(*) FILTER (WHERE l_returnflag = 'R') AS returned
           FROM (SELECT DISTINCT o_orderkey, o_custkey FROM orders) JOIN lineitem ON l_orderkey = o_orderkey GROUP BY 1),
o AS (SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS amount, min(o_orderdate) AS first_order,
             max(o_orderdate) AS last_order FROM orders GROUP BY 1)
SELECT c_custkey, c_name, coalesce(orders, 0), coalesce(amount, 0), coalesce(items, 0), coalesce(returned, 0),
       first_order, last_order
FROM customer LEFT JOIN o ON o.o_custkey = c_custkey LEFT JOIN i ON i.o_custkey = c_custkey
"""
