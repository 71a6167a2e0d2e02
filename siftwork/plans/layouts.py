"""Laid-out copies of tables and the selective queries they serve.

Each job writes (or rewrites) a copy of a table organised for one query shape:
equality columns as folders, range columns sorted inside the files, and, for
covering copies, only the columns the query needs. The query is then answered
from the copy alone. Folder keys are derived columns (the folded status, for
instance), so every original column is kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import day, fold, ts
from siftwork.operators.layout import read_clustered, write_clustered
from siftwork.sources.storage import output_dir
from siftwork.sources.tables import read_table

MONEY = "decimal(28,2)"


def layout_users_recent(spark: SparkSession, base: str, out: str | None = None,
                        status: str = "ACTIVE", region: str = "EU",
                        since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Customers laid out by status, region and creation time; then recent active EU customers.

    Folders: folded account status, region. Files sorted by creation day and
    time.
    """
    path = out or output_dir(spark, base, "customers_by_status_region")
    c = read_table(spark, base, "customers").withColumns({
        "status_key": fold("account_status"), "region_key": F.col("region"),
        "created_day": F.to_date("created_at")})
    schema = write_clustered(c, path, ["status_key", "region_key"], ["created_day", "created_at"])
    copy = read_clustered(spark, path, schema)
    since_ts = ts(since)
    hit = copy.where((F.col("status_key") == status) & (F.col("region_key") == region)
                     & (F.col("created_day") >= F.to_date(since_ts))
                     & (F.col("created_at") >= since_ts))
    return hit.select("customer_id", "account_status", "region", "created_at").orderBy(
        F.col("created_at").desc(), "customer_id")


LAYOUT_USERS_RECENT_SQL = """
SELECT customer_id, account_status, region, created_at FROM customers
WHERE upper(trim(account_status)) = 'ACTIVE' AND region = 'EU'
  AND created_at >= TIMESTAMP '2026-01-01 00:00:00'
ORDER BY created_at DESC, customer_id
"""


def layout_orders_by_store(spark: SparkSession, base: str, out: str | None = None,
                           store_id: int = 101, status: str = "Shipped",
                           since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Orders laid out by store, status and creation time; then one store's shipped orders.

    Folders: folded status, of which there are few. Files sorted by store, creation
    day and time, so that row groups of other stores are skipped. A store with a
    large share of orders is spread over several write tasks by creation day.
    """
    path = out or output_dir(spark, base, "orders_by_store_status")
    o = read_table(spark, base, "shop_orders").withColumns({
        "status_key": fold("status"), "created_day": F.to_date("created_at")})
    schema = write_clustered(o, path, ["status_key"], ["store_id", "created_day", "created_at"])
    copy = read_clustered(spark, path, schema)
    since_ts = ts(since)
    hit = copy.where((F.col("store_id") == store_id)
                     & (F.col("status_key") == status.strip().upper())
                     & (F.col("created_day") >= F.to_date(since_ts))
                     & (F.col("created_at") >= since_ts))
    return hit.select("order_id", "customer_id", "order_total", "created_at").orderBy(
        F.col("created_at").desc(), "order_id")


LAYOUT_ORDERS_BY_STORE_SQL = """
SELECT order_id, customer_id, order_total, created_at FROM shop_orders
WHERE store_id = 101 AND upper(trim(status)) = 'SHIPPED'
  AND created_at >= TIMESTAMP '2026-01-01 00:00:00'
ORDER BY created_at DESC, order_id
"""


def layout_covering_payments(spark: SparkSession, base: str, out: str | None = None,
                             status: str = "PROCESSED", since: str = "2026-01-01") -> DataFrame:
    """A five-column copy of the distinct payments; then processed payments per account and method.

    Repeated deliveries are dropped before the copy is narrowed, since two
    distinct payments may agree on the five kept columns.
    """
    path = out or output_dir(spark, base, "payments_covering")
    p = read_table(spark, base, "payments").dropDuplicates()
    schema = write_clustered(p, path, ["status"], ["payment_date"],
                             include=["account_id", "payment_method", "status", "payment_date",
                                      "amount"])
    copy = read_clustered(spark, path, schema)
    hit = copy.where((fold("status") == status) & (F.col("payment_date") >= day(since)))
    return hit.groupBy("account_id", "payment_method").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"))


LAYOUT_COVERING_PAYMENTS_SQL = """
SELECT account_id, payment_method, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT * FROM payments)
WHERE upper(trim(status)) = 'PROCESSED' AND payment_date >= DATE '2026-01-01'
GROUP BY 1, 2
"""


def layout_covering_payroll(spark: SparkSession, base: str, out: str | None = None,
                            status: str = "ACTIVE", since: str = "2026-01-01") -> DataFrame:
    """A five-column payroll copy of employees; then salaries of recent active hires per team."""
    path = out or output_dir(spark, base, "payroll_covering")
    e = read_table(spark, base, "employees")
    schema = write_clustered(e, path, ["status"], ["hire_date"],
                             include=["department_id", "job_title", "salary", "status",
                                      "hire_date"])
    copy = read_clustered(spark, path, schema)
    hit = copy.where((fold("status") == status) & (F.col("hire_date") >= day(since)))
    return hit.groupBy("department_id", "job_title").agg(
        F.sum("salary").cast(MONEY).alias("total_salary"))


LAYOUT_COVERING_PAYROLL_SQL = """
SELECT department_id, job_title, CAST(sum(salary) AS DECIMAL(28,2)) AS total_salary
FROM employees WHERE upper(trim(status)) = 'ACTIVE' AND hire_date >= DATE '2026-01-01'
GROUP BY 1, 2
"""
