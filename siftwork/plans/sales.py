"""Web-shop jobs over ``shop_orders`` and its order lines.

An order "counts" as a sale when its status, trimmed and upper-cased, is
COMPLETED or SHIPPED. The daily and monthly sales series built here feed the
running totals, the growth report and the written rollup tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import (at_least, day, fold, in_day, in_period, label_is,
                                            month_start, percent, tier)
from siftwork.operators.aggregates import above_mean
from siftwork.operators.ranking import at_group_max, top_n
from siftwork.operators.reshape import pivot_sum, to_long
from siftwork.operators import sequences as seq
from siftwork.operators.sequences import previous_row_growth, running_sum
from siftwork.plans.sqlbits import pct
from siftwork.sources.tables import read_table

MONEY = "decimal(28,2)"


def is_sale(status: str = "status") -> Column:
    """The order counts as a sale: completed or shipped, in any spelling."""
    return label_is(status, "Completed", "Shipped")


def orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def daily_sales(shop_orders: DataFrame) -> DataFrame:
    """Per order date with a sale: number of sales and their billed value (0.00 if all NULL)."""
    return shop_orders.where(is_sale()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("daily_revenue"))


def monthly_sales(shop_orders: DataFrame) -> DataFrame:
    """Per calendar month with a sale (first day of the month): sales and billed value."""
    return shop_orders.where(is_sale()).groupBy(month_start("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("monthly_revenue"))


_SALE_SQL = "upper(trim(status)) IN ('COMPLETED', 'SHIPPED')"
DAILY_SALES_SQL = f"""
SELECT order_date, count(*) AS order_count,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS daily_revenue
FROM shop_orders WHERE {_SALE_SQL} GROUP BY order_date
"""
MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, count(*) AS order_count,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS monthly_revenue
FROM shop_orders WHERE {_SALE_SQL} GROUP BY 1
"""


def case_tiering(spark: SparkSession, base: str) -> DataFrame:
    """Every order labelled High (from 500.00), Mid (from 150.00) or Low Value."""
    o = orders(spark, base)
    label = tier("order_amount", [("500.00", "High Value"), ("150.00", "Mid Value")], "Low Value")
    return o.select("order_id", "order_amount", label.alias("order_tier")).orderBy(
        F.col("order_amount").desc_nulls_last(), "order_id")


CASE_TIERING_SQL = """
SELECT order_id, order_amount,
       CASE WHEN order_amount >= 500.00 THEN 'High Value' WHEN order_amount >= 150.00 THEN 'Mid Value'
            ELSE 'Low Value' END AS order_tier
FROM shop_orders ORDER BY order_amount DESC NULLS LAST, order_id
"""


def day_range_filter(spark: SparkSession, base: str, on_day: str = "2026-08-01") -> DataFrame:
    """Orders created on one calendar day (a half-open range on the stored timestamp)."""
    return orders(spark, base).where(in_day("created_at", on_day)).select(
        "order_id", "customer_id", "created_at")


DAY_RANGE_FILTER_SQL = """
SELECT order_id, customer_id, created_at FROM shop_orders
WHERE created_at >= TIMESTAMP '2026-08-01 00:00:00' AND created_at < TIMESTAMP '2026-08-02 00:00:00'
"""


def scaled_threshold_filter(spark: SparkSession, base: str) -> DataFrame:
    """Completed orders whose subtotal plus 10% reaches 550.00 (subtotal >= 500.00)."""
    o = orders(spark, base).where(
        label_is("status", "Completed") & at_least("order_subtotal", "550.00", factor="1.10"))
    return o.select("order_id", "customer_id", "order_subtotal")


SCALED_THRESHOLD_FILTER_SQL = """
SELECT order_id, customer_id, order_subtotal FROM shop_orders
WHERE upper(trim(status)) = 'COMPLETED' AND order_subtotal * 1.10 >= 550.00
"""


def above_avg_order(spark: SparkSession, base: str) -> DataFrame:
    """Orders billed strictly above the mean billed amount, largest first."""
    out = above_mean(orders(spark, base), "order_amount")
    return out.select("order_id", "customer_id", "order_date", "order_amount").orderBy(
        F.col("order_amount").desc(), "order_id")


ABOVE_AVG_ORDER_SQL = """
SELECT order_id, customer_id, order_date, order_amount FROM shop_orders
WHERE order_amount * (SELECT count(order_amount) FROM shop_orders)
      > (SELECT sum(order_amount) FROM shop_orders)
ORDER BY order_amount DESC, order_id
"""


def latest_per_group_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Every order placed on its customer's latest order date (ties all kept)."""
    out = at_group_max(orders(spark, base), ["customer_id"], "order_date")
    return out.select("customer_id", "order_id", "order_date",
                      F.col("order_total").alias("total_amount")).orderBy("customer_id", "order_id")


LATEST_PER_GROUP_WITH_TIES_SQL = """
SELECT customer_id, order_id, order_date, order_total AS total_amount FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND order_date = (SELECT max(order_date) FROM shop_orders i WHERE i.customer_id = o.customer_id)
ORDER BY customer_id, order_id
"""


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders and billed revenue per calendar year and month, every status, latest first."""
    o = orders(spark, base)
    return o.groupBy(F.year("order_date").cast("bigint").alias("sales_year"),
                     F.month("order_date").cast("bigint").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_amount").cast(MONEY).alias("monthly_revenue"),
    ).orderBy(F.col("sales_year").desc(), F.col("sales_month").desc())


MONTHLY_REVENUE_SQL = """
SELECT year(order_date) AS sales_year, month(order_date) AS sales_month, count(*) AS total_orders,
       CAST(sum(order_amount) AS DECIMAL(28,2)) AS monthly_revenue
FROM shop_orders GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""


def pivot_revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Billed revenue per order year with one column each for US, EU and ASIA."""
    o = orders(spark, base)
    out = pivot_sum(o, [F.year("order_date").cast("bigint").alias("order_year")], F.col("region"),
                    "order_amount", {"US": "us_revenue", "EU": "eu_revenue", "ASIA": "asia_revenue"})
    return out.orderBy("order_year")


PIVOT_REVENUE_BY_REGION_SQL = """
SELECT year(order_date) AS order_year,
  CAST(coalesce(sum(CASE WHEN region = 'US' THEN order_amount END), 0) AS DECIMAL(28,2)) AS us_revenue,
  CAST(coalesce(sum(CASE WHEN region = 'EU' THEN order_amount END), 0) AS DECIMAL(28,2)) AS eu_revenue,
  CAST(coalesce(sum(CASE WHEN region = 'ASIA' THEN order_amount END), 0) AS DECIMAL(28,2))
      AS asia_revenue
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def pivot_revenue_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Completed, cancelled and returned revenue per customer with a completed order."""
    o = orders(spark, base)
    status = F.upper(F.trim("status"))
    out = pivot_sum(o, ["customer_id"], status, "order_amount",
                    {"COMPLETED": "completed_revenue", "CANCELLED": "cancelled_revenue",
                     "RETURNED": "returned_revenue"}, require="COMPLETED")
    return out.orderBy(F.col("completed_revenue").desc(), F.col("customer_id").asc_nulls_first())


PIVOT_REVENUE_BY_STATUS_SQL = """
SELECT customer_id,
  CAST(coalesce(sum(CASE WHEN upper(trim(status)) = 'COMPLETED' THEN order_amount END), 0)
       AS DECIMAL(28,2)) AS completed_revenue,
  CAST(coalesce(sum(CASE WHEN upper(trim(status)) = 'CANCELLED' THEN order_amount END), 0)
       AS DECIMAL(28,2)) AS cancelled_revenue,
  CAST(coalesce(sum(CASE WHEN upper(trim(status)) = 'RETURNED' THEN order_amount END), 0)
       AS DECIMAL(28,2)) AS returned_revenue
FROM shop_orders GROUP BY customer_id
HAVING count(CASE WHEN upper(trim(status)) = 'COMPLETED' THEN 1 END) >= 1
ORDER BY completed_revenue DESC, customer_id NULLS FIRST
"""


def unpivot_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One row per answered post-order survey question."""
    o = orders(spark, base).select(F.col("order_id").alias("survey_id"), "customer_id",
                                   "product_rating", "service_rating", "delivery_rating")
    out = to_long(o, ["survey_id", "customer_id"],
                  {"product_rating": "Product", "service_rating": "Service",
                   "delivery_rating": "Delivery"}, "feedback_category", "rating")
    return out.orderBy("survey_id", "feedback_category")


UNPIVOT_RATINGS_SQL = """
SELECT * FROM (
  SELECT order_id AS survey_id, customer_id, 'Product' AS feedback_category, product_rating AS rating
  FROM shop_orders WHERE product_rating IS NOT NULL
  UNION ALL
  SELECT order_id, customer_id, 'Service', service_rating FROM shop_orders
  WHERE service_rating IS NOT NULL
  UNION ALL
  SELECT order_id, customer_id, 'Delivery', delivery_rating FROM shop_orders
  WHERE delivery_rating IS NOT NULL)
ORDER BY survey_id, feedback_category
"""


def running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running billed revenue over time; orders of one date share the total through it."""
    o = orders(spark, base).select("order_id", "order_date", "order_amount")
    return running_sum(o, "order_amount", ["order_date"], "running_total_revenue",
                       frame="range", bucket=month_start("order_date"))


RUNNING_TOTAL_SQL = """
SELECT order_id, order_date, order_amount,
       CAST(sum(order_amount) OVER (ORDER BY order_date) AS DECIMAL(28,2)) AS running_total_revenue
FROM shop_orders
"""


def _sales_by_date(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    o = orders(spark, base)
    if where is not None:
        o = o.where(where)
    return daily_sales(o).select(F.col("order_date").alias("sale_date"), "daily_revenue")


def running_total_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Running total of daily sales over the whole period, sorted by date."""
    d = _sales_by_date(spark, base)
    out = running_sum(d, "daily_revenue", ["sale_date"], "running_total_revenue", frame="rows",
                      bucket=month_start("sale_date"))
    return out.orderBy("sale_date")


RUNNING_TOTAL_SORTED_SQL = f"""
SELECT order_date AS sale_date, daily_revenue,
       CAST(sum(daily_revenue) OVER (ORDER BY order_date) AS DECIMAL(28,2)) AS running_total_revenue
FROM ({DAILY_SALES_SQL}) ORDER BY sale_date
"""


def running_total_in_period(spark: SparkSession, base: str, start: str = "2026-01-01",
                            end: str = "2026-02-01") -> DataFrame:
    """Running total of daily sales inside one period only, starting from zero."""
    d = _sales_by_date(spark, base, in_period("order_date", day(start), day(end)))
    out = running_sum(d, "daily_revenue", ["sale_date"], "running_total_revenue", frame="rows",
                      bucket=month_start("sale_date"))
    return out.orderBy("sale_date")


RUNNING_TOTAL_IN_PERIOD_SQL = f"""
SELECT order_date AS sale_date, daily_revenue,
       CAST(sum(daily_revenue) OVER (ORDER BY order_date) AS DECIMAL(28,2)) AS running_total_revenue
FROM ({DAILY_SALES_SQL}) WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
ORDER BY sale_date
"""


def period_growth(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month growth of monthly sales against the previous row of the series."""
    m = monthly_sales(orders(spark, base)).select("sales_month", "monthly_revenue")
    out = previous_row_growth(m, "monthly_revenue", "sales_month",
                              prev_col="prev_month_revenue", pct_col="mom_growth_pct")
    return out.orderBy("sales_month")


def _growth_sql(rev: str, prev: str) -> str:
    return (f"CASE WHEN coalesce({prev}, 0) = 0 THEN CAST(0 AS DECIMAL(10,2)) "
            f"ELSE {pct(f'({rev} - {prev}) * 100', f'{prev} * 100')} END")


PERIOD_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL}),
p AS (SELECT sales_month, monthly_revenue,
             lag(monthly_revenue) OVER (ORDER BY sales_month) AS prev_month_revenue FROM m)
SELECT sales_month, monthly_revenue, prev_month_revenue,
       {_growth_sql('monthly_revenue', 'prev_month_revenue')} AS mom_growth_pct
FROM p ORDER BY sales_month
"""


def store_month_report(spark: SparkSession, base: str) -> DataFrame:
    """Per store and month: sales, revenue and growth against the store's previous month."""
    o = orders(spark, base).where(is_sale())
    m = o.groupBy("store_id", month_start("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    return previous_row_growth(m, "revenue", "sales_month", by=["store_id"],
                               prev_col="prev_revenue", pct_col="growth_pct")


STORE_MONTH_REPORT_SQL = f"""
WITH m AS (SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
                  count(*) AS order_count,
                  CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS revenue
           FROM shop_orders WHERE {_SALE_SQL} GROUP BY 1, 2),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY sales_month) AS prev_revenue FROM m)
SELECT store_id, sales_month, order_count, revenue, prev_revenue,
       {_growth_sql('revenue', 'prev_revenue')} AS growth_pct FROM p
"""


def sales_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers and revenue by month, region and status, with every subtotal and the grand total.

    A column that a subtotal leaves out is NULL, and its flag ``all_...`` tells that apart from orders
    without a value. Orders are added up per buyer first, so the groupings spread far fewer rows.
    """
    per = orders(spark, base).groupBy(month_start("order_date").alias("order_month"), "region",
                                      fold("status").alias("status"), "customer_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("order_amount").alias("__amount"))
    keys = {"order_month": "all_months", "region": "all_regions", "status": "all_statuses"}
    out = per.cube(*keys).agg(
        *[F.grouping(c).cast("boolean").alias(flag) for c, flag in keys.items()],
        F.sum("__n").alias("order_count"), F.count_distinct("customer_id").alias("buyer_count"),
        F.coalesce(F.sum("__amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    return out.select(*keys, *keys.values(), "order_count", "buyer_count", "revenue")


SALES_SUBTOTALS_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, region,
                  upper(trim(status)) AS status, customer_id, order_amount FROM shop_orders)
SELECT order_month, region, status, grouping(order_month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(status) = 1 AS all_statuses, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM o GROUP BY CUBE (order_month, region, status)
"""


def sequence_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Places where the sorted invoice numbers skip or repeat a number."""
    return seq.sequence_gaps(orders(spark, base), "invoice_number", row_id="order_id",
                         n_col="missing_after_invoice_number",
                         next_col="next_actual_invoice_number")


SEQUENCE_GAPS_SQL = """
SELECT n AS missing_after_invoice_number, m AS next_actual_invoice_number FROM (
  SELECT invoice_number AS n, lead(invoice_number) OVER (ORDER BY invoice_number) AS m
  FROM shop_orders WHERE invoice_number IS NOT NULL)
WHERE m IS NOT NULL AND m <> n + 1
"""


def sequence_islands(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive invoice numbers: first, last and length of each."""
    return seq.sequence_islands(orders(spark, base), "invoice_number")


SEQUENCE_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT invoice_number AS n FROM shop_orders WHERE invoice_number IS NOT NULL),
g AS (SELECT n, n - row_number() OVER (ORDER BY n) AS k FROM d)
SELECT min(n) AS island_start, max(n) AS island_end, max(n) - min(n) + 1 AS island_length
FROM g GROUP BY k
"""


def invoice_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Invoice numbers carried by two or more orders, with those orders' ids in order."""
    o = orders(spark, base).where(F.col("invoice_number").isNotNull())
    # ids are gathered only for the few numbers that were issued twice
    repeated = o.groupBy("invoice_number").agg(F.count(F.lit(1)).alias("order_count")).where(
        F.col("order_count") >= 2)
    return o.select("invoice_number", "order_id").join(repeated, "invoice_number").groupBy(
        "invoice_number", "order_count").agg(
        F.array_sort(F.collect_list("order_id")).alias("order_ids"))


INVOICE_DUPLICATES_SQL = """
SELECT invoice_number, count(*) AS order_count, list(order_id ORDER BY order_id) AS order_ids
FROM shop_orders WHERE invoice_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def top_n_per_group(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The sales reps with the highest completed or shipped sales in each region."""
    reps = read_table(spark, base, "employees").where(label_is("department", "Sales"))
    sales = (orders(spark, base).where(is_sale() & F.col("sales_rep_id").isNotNull())
             .groupBy("sales_rep_id").agg(F.sum("order_amount").alias("__sales")))
    joined = reps.join(sales, reps["emp_id"] == sales["sales_rep_id"], "left").select(
        "region", F.col("emp_id").alias("rep_id"), F.col("emp_name").alias("rep_name"),
        F.coalesce(F.col("__sales"), F.lit(0)).cast(MONEY).alias("total_sales"))
    best = top_n(joined, ["region"], [F.col("total_sales").desc(), F.col("rep_id").asc()], n)
    return best.orderBy(F.col("region").asc_nulls_first(), F.col("total_sales").desc())


TOP_N_PER_GROUP_SQL = f"""
WITH s AS (SELECT sales_rep_id, sum(order_amount) AS total FROM shop_orders
           WHERE {_SALE_SQL} GROUP BY 1),
r AS (SELECT e.region, e.emp_id AS rep_id, e.emp_name AS rep_name,
             CAST(coalesce(s.total, 0) AS DECIMAL(28,2)) AS total_sales
      FROM employees e LEFT JOIN s ON s.sales_rep_id = e.emp_id
      WHERE upper(trim(e.department)) = 'SALES'),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_sales DESC, rep_id) AS rn FROM r)
SELECT region, rep_id, rep_name, total_sales FROM k WHERE rn <= 2
ORDER BY region NULLS FIRST, total_sales DESC
"""


def repeat_purchase_rate_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Per customer region: customers, buyers, repeat buyers and the repeat rate."""
    customers = read_table(spark, base, "customers")
    per = (orders(spark, base).where(is_sale() & F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("__n")))
    joined = customers.join(per, "customer_id", "left")
    out = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count(F.when(F.col("__n") >= 1, 1)).alias("buyers"),
        F.count(F.when(F.col("__n") >= 2, 1)).alias("repeat_buyers"))
    return out.withColumn("repeat_rate_pct", percent(F.col("repeat_buyers"), F.col("buyers")))


REPEAT_PURCHASE_RATE_BY_REGION_SQL = f"""
WITH n AS (SELECT customer_id, count(*) AS k FROM shop_orders WHERE {_SALE_SQL} GROUP BY 1),
g AS (SELECT c.region, count(*) AS customer_count, count(*) FILTER (WHERE n.k >= 1) AS buyers,
             count(*) FILTER (WHERE n.k >= 2) AS repeat_buyers
      FROM customers c LEFT JOIN n USING (customer_id) GROUP BY c.region)
SELECT region, customer_count, buyers, repeat_buyers,
       {pct('repeat_buyers', 'buyers')} AS repeat_rate_pct FROM g
"""
