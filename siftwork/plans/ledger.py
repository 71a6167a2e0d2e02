"""Payment-ledger jobs. The ledger is fed twice over by its processors, so rows
that are identical in every column are one payment; every job drops those
repeats (a hash shuffle on all columns, partially de-duplicated per partition)
before it adds anything up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import above, day, in_period, in_year, label_is, month_start
from siftwork.operators.reshape import pivot_sum
from siftwork.operators.sequences import running_sum
from siftwork.sources.tables import read_table

MONEY = "decimal(28,2)"


def distinct_payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payments").dropDuplicates()


def filtered_sum_having(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose completed 2026 payments total more than 10,000.00, highest first."""
    p = distinct_payments(spark, base).where(
        label_is("status", "Completed") & in_year("payment_date", 2026))
    g = p.groupBy("account_id").agg(F.sum("amount").alias("total_completed_amount"))
    return g.where(above("total_completed_amount", "10000.00")).select(
        "account_id", F.col("total_completed_amount").cast(MONEY).alias("total_completed_amount")
    ).orderBy(F.col("total_completed_amount").desc(), "account_id")


FILTERED_SUM_HAVING_SQL = """
SELECT account_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_completed_amount
FROM (SELECT DISTINCT * FROM payments)
WHERE upper(trim(status)) = 'COMPLETED' AND year(payment_date) = 2026
GROUP BY account_id HAVING sum(amount) > 10000.00 ORDER BY 2 DESC, 1
"""


def multi_condition_having(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with three or more completed wires in Q2 2026 totalling over 50,000.00."""
    p = distinct_payments(spark, base).where(
        label_is("payment_type", "Wire") & label_is("status", "Completed")
        & in_period("payment_date", day("2026-04-01"), day("2026-07-01")))
    g = p.groupBy("account_id").agg(F.count(F.lit(1)).alias("transfer_count"),
                                    F.sum("amount").alias("total_volume"))
    return g.where((F.col("transfer_count") >= 3) & above("total_volume", "50000.00")).select(
        "account_id", "transfer_count", F.col("total_volume").cast(MONEY).alias("total_volume")
    ).orderBy(F.col("total_volume").desc())


MULTI_CONDITION_HAVING_SQL = """
SELECT account_id, count(*) AS transfer_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume
FROM (SELECT DISTINCT * FROM payments)
WHERE upper(trim(payment_type)) = 'WIRE' AND upper(trim(status)) = 'COMPLETED'
  AND payment_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
GROUP BY account_id HAVING count(*) >= 3 AND sum(amount) > 50000.00 ORDER BY total_volume DESC
"""

_TYPES = {"CREDIT": "credit_total", "DEBIT": "debit_total", "PAYPAL": "paypal_total"}


def pivot_payments_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Credit, debit and PayPal totals per customer who ever paid by credit."""
    p = distinct_payments(spark, base)
    return pivot_sum(p, ["customer_id"], F.upper(F.trim("payment_type")), "amount", _TYPES,
                     require="CREDIT")


def _pivot_sql(by: str) -> str:
    cols = ",\n  ".join(
        f"CAST(coalesce(sum(CASE WHEN upper(trim(payment_type)) = '{k}' THEN amount END), 0) "
        f"AS DECIMAL(28,2)) AS {v}" for k, v in _TYPES.items())
    return (f"SELECT {by},\n  {cols}\nFROM (SELECT DISTINCT * FROM payments) GROUP BY {by}\n"
            f"HAVING count(CASE WHEN upper(trim(payment_type)) = 'CREDIT' THEN 1 END) >= 1")


PIVOT_PAYMENTS_BY_TYPE_SQL = _pivot_sql("customer_id")


def pivot_payments_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The same totals per customer and month, for customer-months with a credit payment."""
    p = distinct_payments(spark, base)
    return pivot_sum(p, ["customer_id", month_start("payment_date").alias("payment_month")],
                     F.upper(F.trim("payment_type")), "amount", _TYPES, require="CREDIT")


PIVOT_PAYMENTS_MONTHLY_SQL = (
    "SELECT customer_id, payment_month, credit_total, debit_total, paypal_total FROM ("
    + _pivot_sql("customer_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month")
    .replace("GROUP BY customer_id, CAST(date_trunc('month', payment_date) AS DATE) AS "
             "payment_month", "GROUP BY 1, 2")
    + ")")


def running_total_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's cumulative spend, payment by payment in date and id order.

    Each customer's payments are split into calendar-month buckets, so a
    customer holding a large share of the ledger is spread over many tasks.
    """
    p = distinct_payments(spark, base).select(
        "customer_id", F.col("payment_date").alias("transaction_date"),
        F.col("payment_id").alias("transaction_id"), "amount")
    return running_sum(p, "amount", ["transaction_date", "transaction_id"], "cumulative_spend",
                       by=["customer_id"], frame="rows", bucket=month_start("transaction_date"))


RUNNING_TOTAL_ROWS_SQL = """
SELECT customer_id, payment_date AS transaction_date, payment_id AS transaction_id, amount,
       CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
           AS cumulative_spend
FROM (SELECT DISTINCT * FROM payments)
"""


def payment_method_mix_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month and payment method: settled amount and its share of the month, in percent.

    A payment is settled when its folded status is PROCESSED or COMPLETED and
    it has an amount; repeated deliveries count once. A NULL method forms its
    own group. The month totals come from a window over the small
    (month, method) table.
    """
    from pyspark.sql import Window

    from siftwork.functions.expressions import percent

    p = distinct_payments(spark, base).where(
        label_is("status", "PROCESSED", "Completed") & F.col("amount").isNotNull())
    per = p.groupBy(month_start("payment_date").alias("payment_month"), "payment_method").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"))
    month_total = F.sum("total_amount").over(Window.partitionBy("payment_month"))
    return per.withColumn("share_pct", percent(F.col("total_amount"), month_total, money=True))


PAYMENT_METHOD_MIX_MONTHLY_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, payment_method,
                  sum(amount) AS total_amount
           FROM (SELECT DISTINCT * FROM payments)
           WHERE upper(trim(status)) IN ('PROCESSED', 'COMPLETED') AND amount IS NOT NULL
           GROUP BY 1, 2),
t AS (SELECT *, sum(total_amount) OVER (PARTITION BY payment_month) AS month_total FROM p)
SELECT payment_month, payment_method, CAST(total_amount AS DECIMAL(28,2)) AS total_amount,
       CASE WHEN month_total = 0 THEN NULL ELSE CAST(CAST(sign(total_amount) * sign(month_total)
            * ((20000 * abs(CAST(total_amount * 100 AS HUGEINT)) + abs(CAST(month_total * 100 AS HUGEINT)))
               // (2 * abs(CAST(month_total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) END AS share_pct
FROM t
"""
