"""Subscription metrics per calendar month: starts, ends, paid plans running, MRR."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.expressions import day, fold, month_start
from siftwork.sources.tables import read_table


def subscription_monthly_metrics(spark: SparkSession, base: str, first_month: str = "2025-01-01",
                                 last_month: str = "2026-12-01") -> DataFrame:
    """One row per calendar month from ``first_month`` to ``last_month``.

    ``started`` / ``ended`` count subscriptions starting / ending in the month.
    A paid plan (trimmed, upper-cased plan type known and not FREE) is running
    at the month's end E (the first instant of the next month) when it started
    before E and had not ended before E, which holds exactly for the months
    from its start month up to the month before its end month. Each paid plan
    therefore adds +1 (and +fee) at its start month and -1 (and -fee) at its
    end month; the running sum of those per-month changes, over the small
    per-month table, gives the plans running and their monthly recurring
    revenue at every month end without pairing plans with months.
    """
    subs = read_table(spark, base, "subscriptions")
    first, last = dt.date.fromisoformat(first_month), dt.date.fromisoformat(last_month)
    calendar = spark.range(1).select(F.explode(F.sequence(
        day(first), day(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))

    started = subs.groupBy(month_start("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("started"))
    ended = subs.where(F.col("ended_at").isNotNull()).groupBy(
        month_start("ended_at").alias("month")).agg(F.count(F.lit(1)).alias("ended"))

    plan = F.upper(F.trim("plan_type"))
    paid = subs.where(plan.isNotNull() & (plan != "FREE")).select(
        month_start("started_at").alias("s"), month_start("ended_at").alias("e"),
        F.coalesce(F.col("monthly_fee"), F.lit(0)).alias("fee"))
    paid = paid.where(F.col("e").isNull() | (F.col("e") > F.col("s")))
    ups = paid.select(F.col("s").alias("month"), F.lit(1).alias("d"), F.col("fee").alias("f"))
    downs = paid.where(F.col("e").isNotNull()).select(
        F.col("e").alias("month"), F.lit(-1).alias("d"), (-F.col("fee")).alias("f"))
    zero = calendar.select("month", F.lit(0).alias("d"),
                           F.lit(0).cast("decimal(18,2)").alias("f"))
    changes = ups.unionByName(downs).unionByName(zero).groupBy("month").agg(
        F.sum("d").alias("d"), F.sum("f").alias("f"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select("month", F.sum("d").over(w).alias("active_paid_at_end"),
                             F.sum("f").over(w).alias("mrr"))

    out = (calendar.join(started, "month", "left").join(ended, "month", "left")
           .join(running, "month", "left"))
    return out.select(
        "month",
        F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
        F.coalesce("ended", F.lit(0)).cast("bigint").alias("ended"),
        F.coalesce("active_paid_at_end", F.lit(0)).cast("bigint").alias("active_paid_at_end"),
        F.coalesce("mrr", F.lit(0)).cast("decimal(28,2)").alias("mrr"))


SUBSCRIPTION_MONTHLY_METRICS_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS month, CAST(range + INTERVAL 1 MONTH AS TIMESTAMP) AS e
           FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH))
SELECT m.month,
  (SELECT count(*) FROM subscriptions s WHERE s.started_at >= m.month AND s.started_at < m.e)
      AS started,
  (SELECT count(*) FROM subscriptions s WHERE s.ended_at >= m.month AND s.ended_at < m.e) AS ended,
  (SELECT count(*) FROM subscriptions s WHERE upper(trim(plan_type)) <> 'FREE'
     AND s.started_at < m.e AND (s.ended_at IS NULL OR s.ended_at >= m.e)) AS active_paid_at_end,
  CAST(coalesce((SELECT sum(monthly_fee) FROM subscriptions s WHERE upper(trim(plan_type)) <> 'FREE'
     AND s.started_at < m.e AND (s.ended_at IS NULL OR s.ended_at >= m.e)), 0) AS DECIMAL(28,2)) AS mrr
FROM m ORDER BY m.month
"""


def plan_churn_90d(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """Per paid plan: subscriptions started, those ended within ``days`` days, and the rate.

    The plan is the trimmed, upper-cased plan type; unknown and FREE plans are
    left out. A subscription churns when it has ended before
    ``started_at + days``. Subscriptions that started less than ``days`` days before
    the latest start or end on record are left out, since they may still churn.
    """
    from siftwork.functions.expressions import percent

    subs = read_table(spark, base, "subscriptions")
    plan = F.upper(F.trim("plan_type"))
    paid = subs.where(plan.isNotNull() & (plan != "FREE")).withColumn("plan", plan)
    seen_until = subs.select(F.max(F.greatest("started_at", "ended_at"))).scalar()
    paid = paid.where(F.col("started_at") + F.expr(f"INTERVAL {int(days)} DAYS") <= seen_until)
    churned = F.col("ended_at").isNotNull() & (
        F.col("ended_at") < F.col("started_at") + F.expr(f"INTERVAL {int(days)} DAYS"))
    out = paid.groupBy("plan").agg(F.count(F.lit(1)).alias("started"),
                                   F.count(F.when(churned, 1)).alias("churned_90d"))
    return out.withColumn("churn_rate_pct", percent(F.col("churned_90d"), F.col("started")))


PLAN_CHURN_90D_SQL = """
WITH s AS (SELECT upper(trim(plan_type)) AS plan,
                  (ended_at IS NOT NULL AND ended_at < started_at + INTERVAL 90 DAY) AS churned
           FROM subscriptions WHERE upper(trim(plan_type)) <> 'FREE'
             AND started_at + INTERVAL 90 DAY <=
                 (SELECT max(greatest(started_at, ended_at)) FROM subscriptions))
SELECT plan, count(*) AS started, count(*) FILTER (WHERE churned) AS churned_90d,
       CAST(CAST((20000 * count(*) FILTER (WHERE churned) + count(*)) // (2 * count(*))
                 AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS churn_rate_pct
FROM s GROUP BY plan
"""


def subscription_survival_curve(spark: SparkSession, base: str, observed_until: str = "2027-01-01") -> DataFrame:
    """Per paid plan, the estimated share of subscriptions that last beyond each number of days.

    A subscription still running at ``observed_until`` says only that it lasted so long. So each day's
    share of endings is taken among the subscriptions that had lasted as long, and the shares that
    stayed are multiplied (the product-limit estimate). The windows run over one row per plan and day.
    """
    end = F.lit(f"{observed_until} 00:00:00").cast("timestamp_ntz")
    subs = read_table(spark, base, "subscriptions").select("started_at", "ended_at", fold("plan_type").alias("plan"))
    subs = subs.where((F.col("plan") != "FREE") & (F.col("started_at") < end)
                      & (F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("started_at"))))
    lasted = F.timestamp_diff("DAY", F.col("started_at"), F.least("ended_at", end)).cast("int")
    days = subs.groupBy("plan", lasted.alias("day")).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col("ended_at") < end).alias("ended"))
    longer = Window.partitionBy("plan").orderBy(F.desc("day"))
    shorter = Window.partitionBy("plan").orderBy("day")
    return days.withColumn("at_risk", F.sum("__n").over(longer)).where("ended > 0").select(
        "plan", "day", "at_risk", "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival"))


SUBSCRIPTION_SURVIVAL_CURVE_SQL = """
WITH s AS (SELECT upper(trim(plan_type)) AS plan, coalesce(ended_at < TIMESTAMP '2027-01-01', false) AS gone,
             CAST(date_sub('day', started_at, least(coalesce(ended_at, TIMESTAMP '2027-01-01'),
                                                    TIMESTAMP '2027-01-01')) AS INTEGER) AS day
           FROM subscriptions WHERE upper(trim(plan_type)) <> 'FREE' AND started_at < TIMESTAMP '2027-01-01'
             AND (ended_at IS NULL OR ended_at >= started_at)),
d AS (SELECT DISTINCT plan, day FROM s WHERE gone),
r AS (SELECT d.plan, d.day, count(*) AS at_risk, count(*) FILTER (WHERE gone AND s.day = d.day) AS ended
      FROM d JOIN s ON s.plan = d.plan AND s.day >= d.day GROUP BY 1, 2)
SELECT plan, day, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY day) AS survival FROM r
"""
