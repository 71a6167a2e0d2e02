"""Customer lists: lookups, matches against orders, contact lists and a 360 summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import (above, in_day, in_year, label_is, normalize_contact)
from siftwork.operators.joins import outer_unmatched, with_match, without_match
from siftwork.operators.reshape import stack_tables
from siftwork.plans.sales import is_sale
from siftwork.sources.tables import read_table

MONEY = "decimal(28,2)"


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customers")


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def string_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased full name and lower-cased email of every customer."""
    c = _customers(spark, base)
    full, email = normalize_contact("first_name", "last_name", "email")
    return c.select("customer_id", full.alias("full_name_uppercase"),
                    email.alias("normalized_email")).orderBy(
        F.col("full_name_uppercase").asc_nulls_first(), "customer_id")


def status_day_filter(spark: SparkSession, base: str, on_day: str = "2026-05-15") -> DataFrame:
    """Customers stored exactly as ACTIVE who last logged in on one day."""
    c = _customers(spark, base).where(
        (F.col("account_status") == "ACTIVE") & in_day("last_login", on_day))
    return c.select("customer_id", "email", "last_login")


STATUS_DAY_FILTER_SQL = """
SELECT customer_id, email, last_login FROM customers
WHERE account_status = 'ACTIVE' AND last_login >= TIMESTAMP '2026-05-15 00:00:00'
  AND last_login < TIMESTAMP '2026-05-16 00:00:00'
"""


def status_day_filter_any_case(spark: SparkSession, base: str, on_day: str = "2026-05-15"
                               ) -> DataFrame:
    """Customers ACTIVE in any letter case (spaces still count) last seen on one day."""
    c = _customers(spark, base).where(
        (F.upper("account_status") == "ACTIVE") & in_day("last_login", on_day))
    return c.select("customer_id", "email", "last_login")


STATUS_DAY_FILTER_ANY_CASE_SQL = """
SELECT customer_id, email, last_login FROM customers
WHERE upper(account_status) = 'ACTIVE' AND CAST(last_login AS DATE) = DATE '2026-05-15'
"""


def inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders with the name and email of their customer, newest first."""
    o, c = _orders(spark, base), _customers(spark, base)
    j = o.join(c.select("customer_id", "customer_name", "email"), "customer_id", "inner")
    return j.select("order_id", "customer_name", "email", "order_date", "order_amount").orderBy(
        F.col("order_date").desc(), "order_id")


INNER_JOIN_SQL = """
SELECT o.order_id, c.customer_name, c.email, o.order_date, o.order_amount
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_date DESC, o.order_id
"""


def multi_table_join(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with customer name, product name, quantity and the line's own price."""
    o = _orders(spark, base).select("order_id", "customer_id")
    c = _customers(spark, base).select("customer_id", "customer_name")
    items = read_table(spark, base, "order_items").select(
        "order_id", "product_id", "quantity", "unit_price")
    products = read_table(spark, base, "products").select("product_id", "product_name")
    j = (items.join(o, "order_id", "inner").join(c, "customer_id", "inner")
         .join(products, "product_id", "inner"))
    return j.select("order_id", "customer_name", "product_name", "quantity",
                    "unit_price").orderBy("order_id")


MULTI_TABLE_JOIN_SQL = """
SELECT o.order_id, c.customer_name, p.product_name, i.quantity, i.unit_price
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
JOIN customers c ON c.customer_id = o.customer_id JOIN products p ON p.product_id = i.product_id
ORDER BY o.order_id
"""


def left_join_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Customers who never placed an order, with empty order columns."""
    out = outer_unmatched(_customers(spark, base), _orders(spark, base), "customer_id",
                          "customer_id", keep=["customer_id", "customer_name"],
                          right_cols=["order_id", "order_amount"])
    return out.select("customer_id", "customer_name", "order_id", "order_amount").orderBy(
        "customer_id")


LEFT_JOIN_UNMATCHED_SQL = """
SELECT c.customer_id, c.customer_name, CAST(NULL AS BIGINT) AS order_id,
       CAST(NULL AS DECIMAL(18,2)) AS order_amount
FROM customers c WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
ORDER BY c.customer_id
"""


def anti_join_left_null(spark: SparkSession, base: str) -> DataFrame:
    """Customers with no order, found by an outer match whose order id came back empty."""
    return outer_unmatched(_customers(spark, base), _orders(spark, base), "customer_id",
                           "order_id", keep=["customer_id", "customer_name"])


ANTI_JOIN_LEFT_NULL_SQL = """
SELECT c.customer_id, c.customer_name FROM customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id WHERE o.order_id IS NULL
"""


def anti_join_not_exists(spark: SparkSession, base: str) -> DataFrame:
    """Customers for whom no order exists."""
    return without_match(_customers(spark, base), _orders(spark, base), "customer_id").select(
        "customer_id", "customer_name")


ANTI_JOIN_NOT_EXISTS_SQL = """
SELECT customer_id, customer_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def _completed_2026(spark: SparkSession, base: str) -> DataFrame:
    return _orders(spark, base).where(label_is("status", "Completed") & in_year("order_date", 2026))


def semi_join_exists(spark: SparkSession, base: str) -> DataFrame:
    """Customers with at least one completed order dated in 2026, each once."""
    out = with_match(_customers(spark, base), _completed_2026(spark, base), "customer_id")
    return out.select("customer_id", "customer_name", "email").orderBy("customer_id")


SEMI_JOIN_EXISTS_SQL = """
SELECT customer_id, customer_name, email FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id
              AND upper(trim(o.status)) = 'COMPLETED' AND year(o.order_date) = 2026)
ORDER BY customer_id
"""


def semi_join_in(spark: SparkSession, base: str) -> DataFrame:
    """The same customers, by membership of their id in the set of qualifying buyers.

    The set is made distinct first, so joining it cannot repeat a customer.
    """
    buyers = (_completed_2026(spark, base).where(F.col("customer_id").isNotNull())
              .select("customer_id").distinct())
    out = _customers(spark, base).join(buyers, "customer_id", "inner")
    return out.select("customer_id", "customer_name", "email")


SEMI_JOIN_IN_SQL = """
SELECT customer_id, customer_name, email FROM customers
WHERE customer_id IN (SELECT customer_id FROM shop_orders
                      WHERE upper(trim(status)) = 'COMPLETED' AND year(order_date) = 2026)
"""


def cte_high_spenders(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose orders total more than 1,000.00, biggest spender first.

    Orders are summed per customer before the join, so the join sees one row
    per customer.
    """
    totals = (_orders(spark, base).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.sum("order_amount").alias("total_spent"))
              .where(above("total_spent", "1000.00")))
    out = totals.join(_customers(spark, base).select("customer_id", "customer_name"),
                      "customer_id", "inner")
    return out.select("customer_id", "customer_name",
                      F.col("total_spent").cast(MONEY).alias("total_spent")).orderBy(
        F.col("total_spent").desc(), "customer_id")


CTE_HIGH_SPENDERS_SQL = """
WITH t AS (SELECT customer_id, sum(order_amount) AS total_spent FROM shop_orders GROUP BY 1)
SELECT c.customer_id, c.customer_name, CAST(t.total_spent AS DECIMAL(28,2)) AS total_spent
FROM t JOIN customers c USING (customer_id) WHERE t.total_spent > 1000.00
ORDER BY total_spent DESC, c.customer_id
"""


def _contact_lists(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = _customers(spark, base)
    us = c.where(F.col("region") == "US").select("customer_id", "email")
    eu_buyers = with_match(c, _orders(spark, base), "customer_id",
                           where=F.col("region") == "EU").select("customer_id", "email")
    return {"US_Region": us, "EU_Region": eu_buyers}


def union_all_tagged(spark: SparkSession, base: str) -> DataFrame:
    """US customers and customers who shipped to the EU, stacked and tagged, repeats kept."""
    return stack_tables(_contact_lists(spark, base), tag_col="source_table").orderBy("customer_id")


UNION_ALL_TAGGED_SQL = """
SELECT customer_id, email, 'US_Region' AS source_table FROM customers WHERE region = 'US'
UNION ALL
SELECT customer_id, email, 'EU_Region' FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id AND o.region = 'EU')
ORDER BY customer_id
"""


def union_distinct(spark: SparkSession, base: str) -> DataFrame:
    """The same two lists stacked without tags, each (customer, email) pair once."""
    return stack_tables(list(_contact_lists(spark, base).values()), distinct=True)


UNION_DISTINCT_SQL = """
SELECT customer_id, email FROM customers WHERE region = 'US'
UNION
SELECT customer_id, email FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id AND o.region = 'EU')
"""


def customer_value_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer: orders, billed sales, payments, paid plans and last app activity.

    Each source is aggregated to one row per customer on its own (partial
    aggregation before the shuffle), and the four small per-customer tables
    are then joined to the customers.
    """
    c = _customers(spark, base).select("customer_id")
    o = _orders(spark, base).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.when(is_sale(), F.col("order_amount"))).alias("__rev"))
    p = (read_table(spark, base, "payments").dropDuplicates()
         .where(label_is("status", "PROCESSED", "Completed"))
         .groupBy("customer_id").agg(F.sum("amount").alias("__paid")))
    plan = F.upper(F.trim("plan_type"))
    s = (read_table(spark, base, "subscriptions")
         .where(plan.isNotNull() & (plan != "FREE"))
         .groupBy(F.col("user_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("__plans")))
    a = (read_table(spark, base, "app_logs").where(F.col("user_id").isNotNull())
         .groupBy(F.col("user_id").alias("customer_id"))
         .agg(F.max("logged_at").alias("last_seen_at")))
    j = c.join(o, "customer_id", "left").join(p, "customer_id", "left") \
         .join(s, "customer_id", "left").join(a, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("__rev", F.lit(0)).cast(MONEY).alias("completed_revenue"),
        F.coalesce("__paid", F.lit(0)).cast(MONEY).alias("total_paid"),
        F.coalesce("__plans", F.lit(0)).cast("bigint").alias("paid_plans"),
        "last_seen_at")


CUSTOMER_VALUE_SUMMARY_SQL = """
SELECT c.customer_id,
  (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS order_count,
  CAST(coalesce((SELECT sum(order_amount) FROM shop_orders o WHERE o.customer_id = c.customer_id
                 AND upper(trim(status)) IN ('COMPLETED', 'SHIPPED')), 0) AS DECIMAL(28,2))
      AS completed_revenue,
  CAST(coalesce((SELECT sum(amount) FROM (SELECT DISTINCT * FROM payments) p
                 WHERE p.customer_id = c.customer_id
                 AND upper(trim(status)) IN ('PROCESSED', 'COMPLETED')), 0) AS DECIMAL(28,2))
      AS total_paid,
  (SELECT count(*) FROM subscriptions s WHERE s.user_id = c.customer_id
   AND upper(trim(plan_type)) <> 'FREE') AS paid_plans,
  (SELECT max(logged_at) FROM app_logs a WHERE a.user_id = c.customer_id) AS last_seen_at
FROM customers c
"""
