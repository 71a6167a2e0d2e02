"""Summary tables built from the raw logs and written for dashboards.

A rollup holds one row per period (and key), so its files are grouped by
month: one folder per month keeps the file count small at any scale. A full
run replaces the whole table. A run over a range of days recomputes those days
from the raw data; the months they fall in are rewritten with the stored rows
of their other days kept as they were (dynamic partition overwrite), so
exactly the requested days change, and a run stopped midway and started again
leaves the same table as one clean run. Each job returns the rows read back
from the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import day, in_period, month_start
from siftwork.plans.sales import (DAILY_SALES_SQL, MONTHLY_SALES_SQL, daily_sales, is_sale,
                                  monthly_sales)
from siftwork.sources.storage import if_written, output_dir, shared_root
from siftwork.sources.tables import read_table


def write_periods(rows: DataFrame, path: str, day_col: str, schema: str,
                  replaced: Column | DataFrame | None = None) -> None:
    """Write day-keyed ``rows`` into month folders at ``path``.

    ``replaced`` names the days that ``rows`` recomputes, as a condition on
    ``day_col`` or as a DataFrame of those days in a column ``__day``. Only the
    months holding those days are rewritten, and their stored rows for other
    days are carried over unchanged. A month left without rows is replaced by
    one row that names only the month; :func:`read_periods` leaves it out.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("month", F.trunc(day_col, "month"))
    if replaced is None:
        (rows.hint("rebalance", F.col("month")).write.partitionBy("month").mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(path))
        return
    stored = if_written(lambda: spark.read.schema(schema).parquet(path))
    if stored is not None:
        gone = (replaced.select(F.trunc("__day", "month").alias("month"))
                if isinstance(replaced, DataFrame) else stored.where(replaced).select("month"))
        months = rows.select("month").union(gone).distinct()
        # sets of months and days: bounded by the calendar, not the data
        kept = stored.join(F.broadcast(months), "month", "left_semi")
        if isinstance(replaced, DataFrame):
            kept = kept.join(F.broadcast(replaced), F.col(day_col) == F.col("__day"), "left_anti")
        else:
            kept = kept.where(~replaced)
        shared_root(spark)
        rows = kept.unionByName(rows)
        emptied = months.join(rows.select("month").distinct(), "month", "left_anti")
        rows = rows.unionByName(emptied.where("month is not null"), allowMissingColumns=True)
        rows = rows.checkpoint(eager=True)
    (rows.hint("rebalance", F.col("month")).write.partitionBy("month").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_periods(spark: SparkSession, path: str, day_col: str, schema: str,
                 where: Column | None = None) -> DataFrame:
    out = spark.read.schema(schema).parquet(path).where(
        F.col(day_col).isNotNull() | F.col("month").isNull())
    return out.where(where) if where is not None else out


_DAILY_SCHEMA = "order_date date, order_count bigint, daily_revenue decimal(28,2), month date"


def daily_sales_rollup(spark: SparkSession, base: str, out: str | None = None,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Per order date: number and billed value of completed or shipped orders.

    With ``start`` / ``end`` (half-open, dates) only those dates are rebuilt.
    """
    path = out or output_dir(spark, base, "daily_sales")
    orders = read_table(spark, base, "shop_orders")
    period = None
    if start or end:
        period = in_period("order_date", day(start or "0001-01-01"), day(end or "9999-12-31"))
        orders = orders.where(period)
    write_periods(daily_sales(orders), path, "order_date", _DAILY_SCHEMA, period)
    return read_periods(spark, path, "order_date", _DAILY_SCHEMA, period).select(
        "order_date", "order_count", "daily_revenue")


DAILY_SALES_ROLLUP_SQL = DAILY_SALES_SQL

_MONTHLY_SCHEMA = "sales_month date, order_count bigint, monthly_revenue decimal(28,2), month date"


def monthly_sales_rollup(spark: SparkSession, base: str, out: str | None = None,
                         start_month: str | None = None, end_month: str | None = None
                         ) -> DataFrame:
    """Per calendar month: number and billed value of completed or shipped orders.

    With ``start_month`` / ``end_month`` (first days of months, the end
    excluded) only those whole months are rebuilt.
    """
    path = out or output_dir(spark, base, "monthly_sales")
    orders = read_table(spark, base, "shop_orders")
    period = None
    if start_month or end_month:
        lo = month_start(day(start_month or "0001-01-01"))
        hi = month_start(day(end_month or "9999-12-01"))
        orders = orders.where(in_period("order_date", lo, hi))
        period = in_period("sales_month", lo, hi)
    write_periods(monthly_sales(orders), path, "sales_month", _MONTHLY_SCHEMA, period)
    return read_periods(spark, path, "sales_month", _MONTHLY_SCHEMA, period).select(
        "sales_month", "order_count", "monthly_revenue")


MONTHLY_SALES_ROLLUP_SQL = MONTHLY_SALES_SQL

_CAMPAIGN_SCHEMA = ("campaign_id bigint, activity_date date, clicks bigint, conversions bigint, "
                    "month date")


def campaign_days(logs: DataFrame) -> DataFrame:
    """Clicks and purchases per campaign and day over distinct log rows."""
    rows = logs.where(F.col("campaign_id").isNotNull()).dropDuplicates()
    return rows.groupBy("campaign_id", F.to_date("logged_at").alias("activity_date")).agg(
        F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("conversions"))


def campaign_daily_rollup(spark: SparkSession, base: str, out: str | None = None,
                          received_since: str | None = None) -> DataFrame:
    """Clicks and purchases per ad campaign and day, written as a table.

    With ``received_since`` only the days touched by rows received since then
    are rebuilt: the set of those days (at most one row per calendar day, so
    small whatever the data) is found first, and those whole days are
    recomputed from the full log, so a late row updates its day.
    """
    path = out or output_dir(spark, base, "campaign_daily")
    logs = read_table(spark, base, "app_logs")
    replaced = None
    if received_since is not None:
        touched = (logs.where(F.col("received_at") >= F.lit(received_since).cast("timestamp_ntz"))
                   .select(F.to_date("logged_at").alias("__day")).distinct())
        shared_root(spark)
        touched = touched.checkpoint(eager=True)
        logs = logs.join(F.broadcast(touched), F.to_date("logged_at") == F.col("__day"),
                         "left_semi")
        replaced = touched
    write_periods(campaign_days(logs), path, "activity_date", _CAMPAIGN_SCHEMA, replaced)
    return read_periods(spark, path, "activity_date", _CAMPAIGN_SCHEMA).select(
        "campaign_id", "activity_date", "clicks", "conversions")


CAMPAIGN_DAILY_ROLLUP_SQL = """
SELECT campaign_id, CAST(logged_at AS DATE) AS activity_date,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'purchase') AS conversions
FROM (SELECT DISTINCT * FROM app_logs) WHERE campaign_id IS NOT NULL GROUP BY 1, 2
"""


_VALUES_SCHEMA = "order_date date, region string, order_count bigint, amounts binary, month date"
#: Size of a summary of amounts. It keeps up to some ten thousand values, so ranks are off by about 0.1 %.
SUMMARY_SIZE = 4096


def summarize_order_values(spark: SparkSession, base: str, out: str, start: str | None = None,
                           end: str | None = None) -> None:
    """Write the stored summaries of order amounts, one per date and region.

    A summary is a mergeable quantile sketch of bounded size over the amounts of completed or shipped
    orders. With ``start`` / ``end`` (half-open, dates) only those dates are replaced.
    """
    rows = read_table(spark, base, "shop_orders").where(is_sale() & F.col("order_amount").isNotNull())
    period = None
    if start or end:
        period = in_period("order_date", day(start or "0001-01-01"), day(end or "9999-12-31"))
        rows = rows.where(period)
    daily = rows.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.kll_sketch_agg_double(F.col("order_amount").cast("double"), F.lit(SUMMARY_SIZE)).alias("amounts"))
    write_periods(daily, out, "order_date", _VALUES_SCHEMA, period)


def read_order_values(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Typical and top order values per region between two dates, both included, from summaries alone."""
    days = read_periods(spark, path, "order_date", _VALUES_SCHEMA,
                        (F.col("order_date") >= day(first)) & (F.col("order_date") <= day(last)))
    merged = days.groupBy("region").agg(F.sum("order_count").alias("order_count"), F.kll_merge_agg_double(
        "amounts", F.lit(SUMMARY_SIZE)).alias("amounts"))
    return merged.select("region", "order_count", *[
        F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name)
        for q, name in ((0.5, "median_value"), (0.9, "p90_value"), (0.99, "p99_value"))])


def order_value_quantiles(spark: SparkSession, base: str, out: str | None = None, first: str = "2025-03-17",
                          last: str = "2026-11-20") -> DataFrame:
    """Write the daily summaries of all dates, then report a range of dates from them."""
    path = out or output_dir(spark, base, "order_values")
    summarize_order_values(spark, base, path)
    return read_order_values(spark, path, first, last)
