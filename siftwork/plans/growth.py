"""Acquisition and engagement: conversion by channel, funnels, cohorts, activity.

Each job takes the Spark session and the folder holding the tables, and returns
a DataFrame; nothing is collected. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.expressions import fold, in_day, in_year, month_start, percent, ts
from siftwork.operators.aggregates import conversion_rate, funnel
from siftwork.operators.ranking import top_n
from siftwork.operators.sequences import date_runs, session_totals
from siftwork.plans.sqlbits import mean, pct
from siftwork.sources.tables import read_table
from siftwork.streaming.io import from_micros, micros


def _signups_2026(spark: SparkSession, base: str) -> DataFrame:
    # customer_id is the key of customers, so each signup is one row.
    return read_table(spark, base, "customers").where(in_year("signup_date", 2026))


def paid_conversion_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Share of 2026 signups per acquisition channel who took a paid plan.

    A subscription converts when its plan, trimmed and upper-cased, is known
    and not FREE, whenever it started.
    """
    subs = read_table(spark, base, "subscriptions")
    paid = fold("plan_type").isNotNull() & (fold("plan_type") != F.lit("FREE"))
    out = conversion_rate(_signups_2026(spark, base), subs, "user_id", "channel",
                          converted=paid, cohort_user="customer_id", unique_cohort=True)
    return out.select("channel", "total_signups", "converted_users",
                      "conversion_rate_pct").orderBy(
        F.col("conversion_rate_pct").desc_nulls_last(), F.col("channel").asc_nulls_first())


PAID_CONVERSION_BY_CHANNEL_SQL = f"""
WITH cohort AS (SELECT customer_id, channel FROM customers
                WHERE signup_date >= DATE '2026-01-01' AND signup_date < DATE '2027-01-01'),
paid AS (SELECT DISTINCT user_id FROM subscriptions
         WHERE upper(trim(plan_type)) <> 'FREE'),
agg AS (SELECT channel, count(*) AS total_signups,
               count(DISTINCT CASE WHEN channel IS NOT NULL AND customer_id IN (SELECT user_id FROM paid)
                                   THEN customer_id END) AS converted_users
        FROM cohort GROUP BY channel)
SELECT channel, total_signups, converted_users,
       {pct('converted_users', 'total_signups')} AS conversion_rate_pct
FROM agg ORDER BY conversion_rate_pct DESC, channel
"""


def conversion_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Share of 2026 signups per source code with any subscription at all."""
    subs = read_table(spark, base, "subscriptions")
    out = conversion_rate(_signups_2026(spark, base), subs, "user_id", "source",
                          cohort_user="customer_id", unique_cohort=True)
    return out.select("source", "total_signups", "converted_users",
                      "conversion_rate_pct").orderBy(
        F.col("conversion_rate_pct").desc_nulls_last(), F.col("source").asc_nulls_first())


CONVERSION_BY_SOURCE_SQL = f"""
WITH cohort AS (SELECT customer_id, source FROM customers
                WHERE signup_date >= DATE '2026-01-01' AND signup_date < DATE '2027-01-01'),
agg AS (SELECT source, count(*) AS total_signups,
               count(DISTINCT CASE WHEN source IS NOT NULL AND EXISTS
                   (SELECT 1 FROM subscriptions s WHERE s.user_id = c.customer_id)
                   THEN customer_id END) AS converted_users
        FROM cohort c GROUP BY source)
SELECT source, total_signups, converted_users,
       {pct('converted_users', 'total_signups')} AS conversion_rate_pct
FROM agg ORDER BY conversion_rate_pct DESC, source
"""


def funnel_counts(spark: SparkSession, base: str) -> DataFrame:
    """One-row funnel of independently counted stages and the paying share of signups."""
    customers = read_table(spark, base, "customers")
    logs = read_table(spark, base, "app_logs")
    subs = read_table(spark, base, "subscriptions")
    out = funnel({"total_signups": (customers, "customer_id"),
                  "active_users": (logs, "user_id"),
                  "paying_users": (subs, "user_id")})
    return out.withColumn("paying_conversion_rate",
                          percent(F.col("paying_users"), F.col("total_signups")))


FUNNEL_COUNTS_SQL = f"""
WITH f AS (SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_signups,
                  (SELECT count(DISTINCT user_id) FROM app_logs) AS active_users,
                  (SELECT count(DISTINCT user_id) FROM subscriptions) AS paying_users)
SELECT total_signups, active_users, paying_users,
       {pct('paying_users', 'total_signups')} AS paying_conversion_rate FROM f
"""


def signup_cohort_activity(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retention: share of each signup-month cohort active in each later month.

    Activity is reduced to distinct (user, month) pairs before it meets the
    customers, so the join carries at most one row per user and month.
    """
    customers = read_table(spark, base, "customers").where(F.col("signup_date").isNotNull())
    cohorts = customers.select("customer_id", month_start("signup_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (read_table(spark, base, "app_logs").where(F.col("user_id").isNotNull())
              .select(F.col("user_id").alias("customer_id"),
                      month_start("logged_at").alias("activity_month")).distinct())
    joined = cohorts.join(active, "customer_id", "inner").where(
        F.col("activity_month") >= F.col("cohort_month"))
    # customer ids are unique and activity is distinct per (user, month), so a
    # plain count is a distinct count here.
    counts = joined.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users"))
    out = counts.join(sizes, "cohort_month", "inner")
    months = (F.months_between("activity_month", "cohort_month")).cast("int")
    return out.select("cohort_month", "activity_month", months.alias("months_since_signup"),
                      "cohort_size", "active_users",
                      percent(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"))


SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM customers WHERE signup_date IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', logged_at) AS DATE) AS activity_month
      FROM app_logs WHERE user_id IS NOT NULL),
j AS (SELECT c.cohort_month, a.activity_month, count(DISTINCT c.customer_id) AS active_users
      FROM c JOIN a ON a.user_id = c.customer_id
      WHERE a.activity_month >= c.cohort_month GROUP BY 1, 2)
SELECT j.cohort_month, j.activity_month,
       CAST(date_diff('month', j.cohort_month, j.activity_month) AS INTEGER) AS months_since_signup,
       s.cohort_size, j.active_users, {pct('j.active_users', 's.cohort_size')} AS retention_pct
FROM j JOIN s USING (cohort_month)
"""


def inactive_customers(spark: SparkSession, base: str, cutoff: str = "2026-10-01 00:00:00"
                       ) -> DataFrame:
    """Customers with no app activity at or after the cutoff, with when they were last seen."""
    customers = read_table(spark, base, "customers")
    last = (read_table(spark, base, "app_logs").where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("logged_at").alias("last_seen_at")))
    joined = customers.join(last, customers["customer_id"] == last["user_id"], "left")
    return joined.where(F.col("last_seen_at").isNull() | (F.col("last_seen_at") < ts(cutoff))
                        ).select("customer_id", "email", "last_seen_at")


INACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.email, (SELECT max(logged_at) FROM app_logs l WHERE l.user_id = c.customer_id)
       AS last_seen_at
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM app_logs l WHERE l.user_id = c.customer_id
                  AND l.logged_at >= TIMESTAMP '2026-10-01 00:00:00')
"""


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active users and distinct events per day of app activity."""
    logs = read_table(spark, base, "app_logs").dropDuplicates()
    return logs.groupBy(F.to_date("logged_at").alias("activity_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(logged_at AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
       count(*) AS events
FROM (SELECT DISTINCT * FROM app_logs) GROUP BY 1
"""


def time_range_count(spark: SparkSession, base: str, on_day: str = "2026-08-01") -> DataFrame:
    """Distinct log events with an id that happened on one calendar day; always one row."""
    logs = read_table(spark, base, "app_logs").where(
        in_day("logged_at", on_day) & F.col("log_id").isNotNull())
    return logs.dropDuplicates().agg(F.count(F.lit(1)).alias("event_count"))


TIME_RANGE_COUNT_SQL = """
SELECT count(*) AS event_count FROM (SELECT DISTINCT * FROM app_logs
WHERE logged_at >= TIMESTAMP '2026-08-01 00:00:00' AND logged_at < TIMESTAMP '2026-08-02 00:00:00'
  AND log_id IS NOT NULL)
"""


def safe_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Purchases over clicks per ad campaign as a percentage, 0.00 without clicks."""
    logs = read_table(spark, base, "app_logs").where(F.col("campaign_id").isNotNull())
    per = logs.dropDuplicates().groupBy("campaign_id").agg(
        F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("conversions"))
    return per.select(
        "campaign_id",
        F.concat(F.lit("Campaign "), F.col("campaign_id").cast("string")).alias("campaign_name"),
        "clicks", "conversions",
        percent(F.col("conversions"), F.col("clicks"), default=0).alias("conversion_rate"))


SAFE_RATIO_SQL = f"""
WITH p AS (SELECT campaign_id, count(*) FILTER (WHERE event_type = 'click') AS clicks,
                  count(*) FILTER (WHERE event_type = 'purchase') AS conversions
           FROM (SELECT DISTINCT * FROM app_logs) WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT campaign_id, 'Campaign ' || CAST(campaign_id AS VARCHAR) AS campaign_name, clicks, conversions,
       coalesce({pct('conversions', 'clicks')}, CAST(0 AS DECIMAL(10,2))) AS conversion_rate FROM p
"""


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: rows, rows that arrived more than a day late, and the longest delay."""
    logs = read_table(spark, base, "app_logs").dropDuplicates()
    micros = F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("received_at"))
    # whole seconds rounded down (also below zero): the remainder is taken off
    # first, so the division is exact
    delay = ((micros - F.pmod(micros, F.lit(1000000))) / F.lit(1000000)).cast("bigint")
    return logs.groupBy(F.to_date("logged_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("received_at") > F.col("logged_at") + F.expr("INTERVAL 24 HOURS"), 1)
                ).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(logged_at AS DATE) AS event_date, count(*) AS row_count,
       count(*) FILTER (WHERE received_at > logged_at + INTERVAL 24 HOUR) AS late_rows,
       max(CAST(floor(date_diff('microsecond', logged_at, received_at) / 1000000.0) AS BIGINT))
           AS max_delay_seconds
FROM (SELECT DISTINCT * FROM app_logs) GROUP BY 1
"""


def latest_row_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one latest login per user: latest time, then highest log id, then device."""
    logins = read_table(spark, base, "app_logs").where(
        (F.col("event_type") == "login") & F.col("user_id").isNotNull())
    best = top_n(logins, ["user_id"], [F.col("logged_at").desc(), F.col("log_id").desc_nulls_last(),
                                       F.col("device_type").asc()], 1)
    return best.select("user_id", "device_type", F.col("logged_at").alias("login_timestamp"))


LATEST_ROW_PER_KEY_SQL = """
SELECT user_id, device_type, logged_at AS login_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY logged_at DESC, log_id DESC NULLS LAST,
                               device_type ASC) AS rn
  FROM app_logs WHERE event_type = 'login' AND user_id IS NOT NULL) WHERE rn = 1
"""


def login_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive calendar days on which a user logged in."""
    logins = read_table(spark, base, "app_logs").where(
        (F.col("event_type") == "login") & F.col("user_id").isNotNull())
    runs = date_runs(logins.select("user_id", F.to_date("logged_at").alias("d")), ["user_id"], "d")
    return runs.select("user_id", F.col("run_start").alias("streak_start"),
                       F.col("run_end").alias("streak_end"), F.col("run_days").alias("streak_days"))


LOGIN_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(logged_at AS DATE) AS d FROM app_logs
           WHERE event_type = 'login' AND user_id IS NOT NULL),
s AS (SELECT user_id, d, CASE WHEN lag(d) OVER (PARTITION BY user_id ORDER BY d) = d - 1
                              THEN 0 ELSE 1 END AS new_run FROM d),
g AS (SELECT user_id, d, sum(new_run) OVER (PARTITION BY user_id ORDER BY d) AS grp FROM s)
SELECT user_id, min(d) AS streak_start, max(d) AS streak_end,
       CAST(max(d) - min(d) + 1 AS BIGINT) AS streak_days FROM g GROUP BY user_id, grp
"""


def session_summary(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's app activity split into sessions at silences over ``gap_minutes``.

    Repeated rows count once. A hash tells a user's rows of one instant apart, so payloads are not shuffled.
    """
    logs = read_table(spark, base, "app_logs").where(F.col("user_id").isNotNull())
    # the hash passes over nulls, so where they are is hashed too
    row = F.xxhash64(*logs.columns, *[F.col(c).isNull() for c in logs.columns])
    events = logs.select("user_id", "logged_at", (F.col("event_type") == "purchase").alias("purchase"),
                         row.alias("row")).dropDuplicates()
    return session_totals(events, "user_id", "logged_at", gap_minutes * 60, {
        "event_count": F.count(F.lit(1)),
        "purchase_count": F.count(F.when(F.col("purchase"), 1))})


SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM app_logs WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(logged_at) OVER (PARTITION BY user_id ORDER BY logged_at) IS NULL
                       OR logged_at > lag(logged_at) OVER (PARTITION BY user_id ORDER BY logged_at)
                                      + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s FROM r),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY logged_at
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
       count(*) AS event_count, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM g GROUP BY user_id, sid
"""


def peak_concurrent_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """The largest number of sessions open at once in each clock hour, and when it was first reached.

    A session is open from its first event until ``gap_minutes`` after its last, both included. Sessions add
    one where they open and take one away a microsecond after they end. These changes are summed
    within each hour. The number open at its start, and hours without a change, come from the table of hours.
    """
    hour = 3_600_000_000
    sessions = session_summary(spark, base, gap_minutes).select(
        micros("session_start").alias("opens"),
        (micros("session_end") + gap_minutes * 60_000_000 + 1).alias("closes"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).cast("bigint").alias("change"))
    changes = sessions.select(F.inline(F.array(change(F.col("opens"), 1), change(F.col("closes"), -1))))
    at = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.expr(f"at - pmod(at, {hour})"))
    sofar = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = at.withColumn("open", sofar).groupBy("hour").agg(
        F.sum("change").alias("change"), F.min("at").alias("first"),
        F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    # until the first change of an hour, as many are open as at the end of the hour before
    start = F.struct(F.lit(0).cast("bigint").alias("open"), (-F.col("hour")).alias("before"))
    peak = F.when(F.col("first") > F.col("hour"), F.greatest("peak", start)).otherwise(F.col("peak"))
    by_hour = Window.orderBy("hour")
    carried = F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = peaks.select("hour", "change", peak.alias("peak"), carried.alias("carried"),
                         F.coalesce(F.lead("hour").over(by_hour), F.col("hour") + hour).alias("next"))
    # an hour may have open sessions and no change
    each = hours.select("*", F.explode(F.sequence("hour", F.col("next") - hour, F.lit(hour))).alias("at"))
    quiet = F.col("at") > F.col("hour")
    return each.select(
        from_micros("at").alias("hour_start"),
        (F.col("carried") + F.when(quiet, F.col("change")).otherwise(F.col("peak.open"))).alias("peak_sessions"),
        from_micros(F.when(quiet, F.col("at")).otherwise(-F.col("peak.before"))).alias("peak_at")).where("peak_sessions > 0")


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT session_start AS a, session_end + INTERVAL 30 MINUTE AS b FROM ({SESSION_SUMMARY_SQL})),
h AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM s),
i AS (SELECT a AS t, 1 AS d, 0 AS e FROM s UNION ALL SELECT b, 0, 1 FROM s UNION ALL SELECT h, 0, 0 FROM h),
t AS (SELECT t, sum(d) AS d, sum(e) AS e FROM i GROUP BY t),
n AS (SELECT t, CAST(sum(d) OVER (ORDER BY t) - coalesce(sum(e) OVER (
        ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n FROM t),
k AS (SELECT date_trunc('hour', t) AS hour_start, n AS peak_sessions, t AS peak_at,
        row_number() OVER (PARTITION BY date_trunc('hour', t) ORDER BY n DESC, t) AS r FROM n)
SELECT hour_start, peak_sessions, peak_at FROM k WHERE r = 1
"""


def cohort_revenue_ltv(spark: SparkSession, base: str) -> DataFrame:
    """Per signup-month cohort and month since signup: sales, cumulative sales and
    cumulative sales per cohort customer (lifetime value to date).

    Completed or shipped orders (any spelling) of cohort customers count from
    the signup month on. Orders are summed per (customer, month) before they
    meet the customers; the running total runs over the small
    (cohort, month) table.
    """
    from pyspark.sql import Window

    from siftwork.functions.expressions import label_is, mean_half_up

    customers = read_table(spark, base, "customers").where(F.col("signup_date").isNotNull())
    cohorts = customers.select("customer_id", month_start("signup_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    sales = (read_table(spark, base, "shop_orders")
             .where(label_is("status", "Completed", "Shipped") & F.col("customer_id").isNotNull())
             .groupBy("customer_id", month_start("order_date").alias("order_month"))
             .agg(F.sum("order_amount").alias("__amt")))
    joined = cohorts.join(sales, "customer_id", "inner").where(
        F.col("order_month") >= F.col("cohort_month"))
    per = joined.groupBy("cohort_month", F.months_between("order_month", "cohort_month")
                         .cast("int").alias("months_since_signup")).agg(
        F.coalesce(F.sum("__amt"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    w = (Window.partitionBy("cohort_month").orderBy("months_since_signup")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = per.join(sizes, "cohort_month", "inner").withColumn(
        "cumulative_revenue", F.sum("revenue").over(w).cast("decimal(28,2)"))
    return out.select("cohort_month", "months_since_signup", "cohort_size", "revenue",
                      "cumulative_revenue",
                      mean_half_up(F.col("cumulative_revenue"), F.col("cohort_size"))
                      .alias("ltv_per_customer"))


COHORT_REVENUE_LTV_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM customers WHERE signup_date IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
o AS (SELECT c.cohort_month,
             CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', o.order_date) AS DATE))
                  AS INTEGER) AS months_since_signup,
             o.order_amount
      FROM shop_orders o JOIN c ON c.customer_id = o.customer_id
      WHERE upper(trim(o.status)) IN ('COMPLETED', 'SHIPPED')
        AND date_trunc('month', o.order_date) >= c.cohort_month),
r AS (SELECT cohort_month, months_since_signup,
             CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS revenue FROM o GROUP BY 1, 2),
k AS (SELECT r.*, s.cohort_size,
             CAST(sum(revenue) OVER (PARTITION BY r.cohort_month ORDER BY months_since_signup)
                  AS DECIMAL(28,2)) AS cumulative_revenue
      FROM r JOIN s USING (cohort_month))
SELECT cohort_month, months_since_signup, cohort_size, revenue, cumulative_revenue,
       {mean('cumulative_revenue', 'cohort_size')} AS ltv_per_customer FROM k
"""
