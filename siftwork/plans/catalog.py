"""Catalogue jobs: product prices, course revenue, category leaders and basket pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import at_least
from siftwork.operators.aggregates import above_mean, revenue_per_item
from siftwork.operators.ranking import top_n
from siftwork.plans.sqlbits import pct
from siftwork.sources.tables import read_table


def above_avg_price(spark: SparkSession, base: str) -> DataFrame:
    """Products priced strictly above the mean catalogue price, dearest first."""
    out = above_mean(read_table(spark, base, "products"), "unit_price")
    return out.select("product_id", "product_name", "unit_price").orderBy(
        F.col("unit_price").desc(), "product_id")


ABOVE_AVG_PRICE_SQL = """
SELECT product_id, product_name, unit_price FROM products
WHERE unit_price * (SELECT count(unit_price) FROM products) > (SELECT sum(unit_price) FROM products)
ORDER BY unit_price DESC, product_id
"""


def offset_threshold_filter(spark: SparkSession, base: str) -> DataFrame:
    """Active products whose price less 15.00 is at least 85.00 (priced 100.00 or more)."""
    p = read_table(spark, base, "products").where(
        (F.col("is_active") == 1) & at_least("unit_price", "85.00", offset="-15.00"))
    return p.select("product_id", "product_name", "unit_price")


OFFSET_THRESHOLD_FILTER_SQL = """
SELECT product_id, product_name, unit_price FROM products
WHERE is_active = 1 AND unit_price - 15.00 >= 85.00
"""


def _course_revenue(spark: SparkSession, base: str, zero_if_unsold: bool) -> DataFrame:
    courses = read_table(spark, base, "courses")
    sales = read_table(spark, base, "enrollments")
    out = revenue_per_item(courses, sales, "course_id", "price", "discount_applied",
                           zero_if_unsold=zero_if_unsold)
    return out.select("course_id", "course_name", "price", "total_revenue").orderBy(
        F.col("total_revenue").desc(), "course_id")


def left_join_net_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Net course revenue; a course without enrolments shows its list price."""
    return _course_revenue(spark, base, zero_if_unsold=False)


LEFT_JOIN_NET_REVENUE_SQL = """
SELECT c.course_id, c.course_name, c.price,
       CAST(sum(c.price - coalesce(e.discount_applied, 0)) AS DECIMAL(28,2)) AS total_revenue
FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id
GROUP BY c.course_id, c.course_name, c.price ORDER BY total_revenue DESC, c.course_id
"""


def net_revenue_zero_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Net course revenue where a course with no enrolment earns 0.00."""
    return _course_revenue(spark, base, zero_if_unsold=True)


NET_REVENUE_ZERO_UNMATCHED_SQL = """
SELECT c.course_id, c.course_name, c.price,
       CAST(coalesce(sum(CASE WHEN e.enrollment_id IS NOT NULL
                              THEN c.price - coalesce(e.discount_applied, 0) END), 0)
            AS DECIMAL(28,2)) AS total_revenue
FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id
GROUP BY c.course_id, c.course_name, c.price ORDER BY total_revenue DESC, c.course_id
"""


def product_category_top3(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The products with the highest line revenue in each catalogue category.

    Lines are summed per product first (partial aggregation), joined to the
    catalogue, and the rank filter keeps ``n`` rows per category on each side
    of the shuffle.
    """
    lines = read_table(spark, base, "order_items")
    per = lines.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("__rev"))
    products = read_table(spark, base, "products").select("product_id", "product_name", "category")
    j = products.join(per, "product_id", "left").withColumn(
        "revenue", F.coalesce(F.col("__rev"), F.lit(0)).cast("decimal(38,2)"))
    best = top_n(j, ["category"], [F.col("revenue").desc(), F.col("product_id").asc()], n,
                 rank_col="category_rank")
    return best.select("category", F.col("category_rank").cast("int").alias("category_rank"),
                       "product_id", "product_name", "revenue")


PRODUCT_CATEGORY_TOP3_SQL = """
WITH r AS (SELECT product_id, sum(quantity * unit_price) AS rev FROM order_items GROUP BY 1),
p AS (SELECT p.category, p.product_id, p.product_name,
             CAST(coalesce(r.rev, 0) AS DECIMAL(38,2)) AS revenue
      FROM products p LEFT JOIN r USING (product_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rn
      FROM p)
SELECT category, CAST(rn AS INTEGER) AS category_rank, product_id, product_name, revenue
FROM k WHERE rn <= 3
"""


def basket_pairs(spark: SparkSession, base: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought together on at least ``min_orders`` distinct orders.

    A pair can only reach the threshold if each of its products does, so
    order lines are first cut to products that appear on ``min_orders`` orders
    or more (the a-priori rule). The remaining (order, product) pairs are
    distinct, joined to themselves on the order with ``a < b``, and counted
    per pair with partial aggregation.
    """
    contains = read_table(spark, base, "order_items").select("order_id", "product_id").distinct()
    frequent = (contains.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") >= min_orders).select("product_id"))
    kept = contains.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
            .where(F.col("orders_together") >= min_orders))


BASKET_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def course_completion_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per course category: enrolments, completed and refunded ones, and the completion rate.

    Status labels are folded (trimmed, upper-cased). Enrolments naming no
    course are left out. Enrolments are counted per course first, so the join
    to the catalogue carries one row per course.
    """
    from siftwork.functions.expressions import fold, percent

    status = fold("status")
    per_course = read_table(spark, base, "enrollments").groupBy("course_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count(F.when(status == "COMPLETED", 1)).alias("__done"),
        F.count(F.when(status == "REFUNDED", 1)).alias("__refunded"))
    courses = read_table(spark, base, "courses").select("course_id", "category")
    per_cat = courses.join(per_course, "course_id", "inner").groupBy("category").agg(
        F.sum("__n").cast("bigint").alias("enrollments"),
        F.sum("__done").cast("bigint").alias("completed"),
        F.sum("__refunded").cast("bigint").alias("refunded"))
    return per_cat.withColumn("completion_rate_pct",
                              percent(F.col("completed"), F.col("enrollments")))


COURSE_COMPLETION_BY_CATEGORY_SQL = f"""
WITH e AS (SELECT c.category, upper(trim(e.status)) AS s FROM enrollments e
           JOIN courses c ON c.course_id = e.course_id)
SELECT category, count(*) AS enrollments, count(*) FILTER (WHERE s = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE s = 'REFUNDED') AS refunded,
       {pct("count(*) FILTER (WHERE s = 'COMPLETED')", 'count(*)')} AS completion_rate_pct
FROM e GROUP BY category
"""
