"""Revenue by line of business, campaign, sales rep and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.expressions import cents, fold, label_is, month_start, ratio_half_up
from siftwork.operators.joins import join_on_keys
from siftwork.operators.sequences import running_sum
from siftwork.sources.tables import read_table

MONEY = "decimal(28,2)"
FIRST, END = "2025-01-01", "2027-01-01"


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def _months(spark: SparkSession) -> DataFrame:
    """The 24 months of the two years on record."""
    step = F.expr("INTERVAL 1 MONTH")
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(FIRST)), F.to_date(F.lit("2026-12-01")), step)).alias("month"))


def _paid(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where(F.col("plan_type").isNotNull() & (fold("plan_type") != "FREE"))


def _instants(subs: DataFrame) -> DataFrame:
    """For each subscription, the first instants of months (``at``) at which it runs."""
    first = F.greatest(F.to_date(F.lit(FIRST)), month_start("started_at"))
    last = F.least(F.to_date(F.lit(END)), F.coalesce(month_start("ended_at"), F.to_date(F.lit(END))))
    at = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("at")
    instant = F.col("at").cast("timestamp_ntz")
    return subs.where(first <= last).select("*", at).where(
        (F.col("started_at") < instant) & (F.col("ended_at").isNull() | (F.col("ended_at") >= instant)))


def company_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month of 2025-2026: sales of the web shop, of courses, and subscription fees.

    Shop sales are completed or shipped orders. Courses count at their price less the discount,
    unless refunded. Subscriptions count with their fee if they run at the month's end.
    """
    orders = read_table(spark, base, "shop_orders").where(label_is("status", "Completed", "Shipped"))
    shop = orders.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("order_amount").alias("shop"))
    courses = read_table(spark, base, "courses").select("course_id", "price")
    sold = read_table(spark, base, "enrollments").where(
        F.col("status").isNull() | (fold("status") != "REFUNDED"))
    per_course = sold.groupBy("course_id", month_start("enrolled_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("discount_applied").alias("off"))
    # a course without a price adds nothing, and neither do its discounts
    course = per_course.join(courses, "course_id").where("price is not null").groupBy("month").agg(
        F.sum(F.col("price") * F.col("n") - F.coalesce("off", F.lit(0))).alias("course"))
    fees = _instants(_paid(read_table(spark, base, "subscriptions"))).groupBy(
        F.add_months("at", -1).alias("month")).agg(F.sum("monthly_fee").alias("fees"))
    rows = _months(spark)
    for part in (shop, course, fees):
        rows = rows.join(part, "month", "left")
    rows = rows.select("month", _money(F.col("shop")).alias("shop_revenue"),
                       _money(F.col("course")).alias("course_revenue"),
                       _money(F.col("fees")).alias("subscription_revenue"))
    return rows.withColumn("total_revenue", (
        F.col("shop_revenue") + F.col("course_revenue") + F.col("subscription_revenue")).cast(MONEY))


COMPANY_REVENUE_MONTHLY_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS month, CAST(range + INTERVAL 1 MONTH AS DATE) AS e
           FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)),
r AS (SELECT month,
  CAST(coalesce((SELECT sum(order_amount) FROM shop_orders WHERE order_date >= month AND order_date < e
     AND upper(trim(status)) IN ('COMPLETED', 'SHIPPED')), 0) AS DECIMAL(28,2)) AS shop_revenue,
  CAST(coalesce((SELECT sum(c.price - coalesce(n.discount_applied, 0)) FROM enrollments n
     JOIN courses c USING (course_id) WHERE n.enrolled_at >= month AND n.enrolled_at < e
     AND upper(trim(n.status)) IS DISTINCT FROM 'REFUNDED'), 0) AS DECIMAL(28,2)) AS course_revenue,
  CAST(coalesce((SELECT sum(monthly_fee) FROM subscriptions WHERE started_at < e
     AND (ended_at IS NULL OR ended_at >= e) AND upper(trim(plan_type)) <> 'FREE'), 0)
     AS DECIMAL(28,2)) AS subscription_revenue FROM m)
SELECT *, CAST(shop_revenue + course_revenue + subscription_revenue AS DECIMAL(28,2)) AS total_revenue
FROM r
"""


def mrr_movements_monthly(spark: SparkSession, base: str) -> DataFrame:
    """What changed monthly recurring revenue: new, returning, growing, shrinking and lost users.

    A user's revenue is taken at the first instant of each month. The change over a month is
    new if they never paid before, reactivated if they did but not at its start.
    """
    fees = _instants(_paid(read_table(spark, base, "subscriptions"))).groupBy("user_id", "at").agg(
        F.coalesce(F.sum("monthly_fee"), F.lit(0)).alias("mrr")).where("mrr <> 0")
    # at most 25 rows per user; each month is seen from its start and from its end
    user = Window.partitionBy("user_id")
    fees = fees.withColumn("first_at", F.min("at").over(user))
    sides = fees.select("user_id", "first_at", F.col("at").alias("month"), F.col("mrr").alias("p"),
                        F.lit(0).cast(MONEY).alias("c")).unionByName(
        fees.select("user_id", "first_at", F.add_months("at", -1).alias("month"),
                    F.lit(0).cast(MONEY).alias("p"), F.col("mrr").alias("c")))
    change = sides.groupBy("user_id", "first_at", "month").agg(F.sum("p").alias("p"), F.sum("c").alias("c"))
    p, c = F.col("p"), F.col("c")
    total = lambda when, value: F.sum(F.when(when, value))
    sums = change.groupBy("month").agg(
        F.sum(p).alias("opening_mrr"),
        total((p == 0) & (F.col("first_at") > F.col("month")), c).alias("new_mrr"),
        total((p == 0) & (F.col("first_at") <= F.col("month")), c).alias("reactivated_mrr"),
        total((p > 0) & (c > p), c - p).alias("expansion_mrr"),
        total((c > 0) & (c < p), p - c).alias("contraction_mrr"),
        total(c == 0, p).alias("churned_mrr"), F.sum(c).alias("closing_mrr"))
    names = [n for n in sums.columns if n != "month"]
    return _months(spark).join(sums, "month", "left").select(
        "month", *[_money(F.col(n)).alias(n) for n in names])


MRR_MOVEMENTS_MONTHLY_SQL = """
WITH b AS (SELECT CAST(range AS DATE) AS t FROM range(DATE '2025-01-01', DATE '2027-02-01', INTERVAL 1 MONTH)),
u AS (SELECT DISTINCT user_id FROM subscriptions),
v AS (SELECT u.user_id, b.t, coalesce(sum(s.monthly_fee), 0) AS mrr FROM u CROSS JOIN b
      LEFT JOIN subscriptions s ON s.user_id IS NOT DISTINCT FROM u.user_id AND s.started_at < b.t
        AND (s.ended_at IS NULL OR s.ended_at >= b.t) AND upper(trim(s.plan_type)) <> 'FREE' GROUP BY 1, 2),
w AS (SELECT t AS month, mrr AS p, lead(mrr) OVER (PARTITION BY user_id ORDER BY t) AS c,
        coalesce(max(mrr) OVER (PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING), 0) AS before FROM v)
SELECT month, CAST(sum(p) AS DECIMAL(28,2)) AS opening_mrr,
  CAST(coalesce(sum(c) FILTER (WHERE p = 0 AND before = 0), 0) AS DECIMAL(28,2)) AS new_mrr,
  CAST(coalesce(sum(c) FILTER (WHERE p = 0 AND before > 0), 0) AS DECIMAL(28,2)) AS reactivated_mrr,
  CAST(coalesce(sum(c - p) FILTER (WHERE p > 0 AND c > p), 0) AS DECIMAL(28,2)) AS expansion_mrr,
  CAST(coalesce(sum(p - c) FILTER (WHERE c > 0 AND c < p), 0) AS DECIMAL(28,2)) AS contraction_mrr,
  CAST(coalesce(sum(p) FILTER (WHERE c = 0), 0) AS DECIMAL(28,2)) AS churned_mrr,
  CAST(sum(c) AS DECIMAL(28,2)) AS closing_mrr
FROM w WHERE month < DATE '2027-01-01' GROUP BY month
"""


def rep_quota_attainment(spark: SparkSession, base: str) -> DataFrame:
    """Per sales rep and quarter: completed sales against the quota and the region's median rep."""
    reps = read_table(spark, base, "employees").where(label_is("department", "Sales")).select(
        F.col("emp_id").alias("rep_id"), "region")
    quarter = lambda c: F.trunc(c, "quarter").alias("quarter_start")
    sales = (read_table(spark, base, "shop_orders")
             .where(label_is("status", "Completed", "Shipped") & F.col("sales_rep_id").isNotNull())
             .groupBy(F.col("sales_rep_id").alias("rep_id"), quarter("order_date"))
             .agg(F.sum("order_amount").alias("sales")))
    quotas = read_table(spark, base, "sales_quotas").groupBy("rep_id", "quarter_start").agg(
        F.max_by("quota_amount", F.struct("set_on", "quota_id")).alias("quota_amount"))
    # eight rows per rep
    each = reps.withColumn("quarter_start", F.explode(F.array(*[
        F.to_date(F.lit(f"{y}-{m:02}-01")) for y in (2025, 2026) for m in (1, 4, 7, 10)])))
    rows = each.join(sales, ["rep_id", "quarter_start"], "left").join(
        quotas, ["rep_id", "quarter_start"], "left").withColumn(
        "completed_sales", _money(F.col("sales")))
    group = Window.partitionBy("region", "quarter_start")
    n, nth = F.count(F.lit(1)).over(group), F.row_number().over(group.orderBy("completed_sales"))
    middle = rows.select("region", "quarter_start", "completed_sales", n.alias("n"), nth.alias("nth")).where(
        (2 * F.col("nth") >= F.col("n")) & (2 * F.col("nth") <= F.col("n") + 2))
    median = middle.groupBy(F.col("region").alias("of"), F.col("quarter_start").alias("quarter")).agg(
        ratio_half_up(cents(F.sum("completed_sales")), F.count(F.lit(1)) * 100, precision=28)
        .alias("region_median_sales"))
    quota = F.col("quota_amount")
    return rows.join(median, rows["region"].eqNullSafe(median["of"])
                     & (rows["quarter_start"] == median["quarter"])).select(
        "rep_id", "quarter_start", "region", "completed_sales", "quota_amount",
        F.when(quota > 0, ratio_half_up(cents(F.col("completed_sales")) * 100, cents(quota), precision=28))
        .alias("attainment_pct"), "region_median_sales")


REP_QUOTA_ATTAINMENT_SQL = """
WITH q AS (SELECT CAST(range AS DATE) AS quarter_start
           FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 3 MONTH)),
r AS (SELECT e.emp_id AS rep_id, q.quarter_start, e.region, CAST(coalesce((SELECT sum(order_amount) FROM shop_orders o
        WHERE o.sales_rep_id = e.emp_id AND upper(trim(o.status)) IN ('COMPLETED', 'SHIPPED')
          AND o.order_date >= q.quarter_start AND o.order_date < q.quarter_start + INTERVAL 3 MONTH), 0)
        AS DECIMAL(28,2)) AS completed_sales,
        (SELECT quota_amount FROM sales_quotas s WHERE s.rep_id = e.emp_id AND s.quarter_start = q.quarter_start
         ORDER BY set_on DESC, quota_id DESC LIMIT 1) AS quota_amount
      FROM employees e CROSS JOIN q WHERE upper(trim(e.department)) = 'SALES'),
m AS (SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY completed_sales) AS k FROM r
      WINDOW w AS (PARTITION BY region, quarter_start)),
d AS (SELECT region, quarter_start, CAST(CAST(sum(completed_sales) * 100 AS HUGEINT) AS HUGEINT) AS t, count(*) AS c
      FROM m WHERE 2 * k BETWEEN n AND n + 2 GROUP BY 1, 2)
SELECT r.*, CASE WHEN quota_amount > 0 THEN CAST(CAST((20000 * CAST(completed_sales * 100 AS HUGEINT)
         + CAST(quota_amount * 100 AS HUGEINT)) // (2 * CAST(quota_amount * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 100
         AS DECIMAL(28,2)) END AS attainment_pct,
  CAST(CAST((2 * d.t + d.c) // (2 * d.c) AS DECIMAL(38,0)) / 100 AS DECIMAL(28,2)) AS region_median_sales
FROM r JOIN d ON d.region IS NOT DISTINCT FROM r.region AND d.quarter_start = r.quarter_start
"""


def _octave(value: str) -> Column:
    """Never decreases with ``value``, and takes no more than some hundred values."""
    return F.floor(8 * F.log2(1 + F.greatest(F.col(value), F.lit(0))))


def _fifth(buyers: DataFrame, value: str, bucket: Column, out: str) -> DataFrame:
    """Add the score 1 to 5 of each row by the share of rows with a smaller ``value``.

    NULL is smaller than any value. Rows are counted per value, and the running count over
    values is split into buckets.
    """
    counts = buyers.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    upto = running_sum(counts, "__n", [value], "__upto", frame="rows", bucket=bucket, result_type="bigint")
    total = buyers.agg(F.count(F.lit(1))).scalar()
    score = (1 + F.expr("5 * (__upto - __n) div __total")).cast("int")
    scores = upto.withColumn("__total", total).select(value, score.alias(out))
    return join_on_keys(buyers, scores, [value])


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every buyer from 1 to 5 on how recently, how often and for how much they bought.

    A buyer whose orders all lack a date counts as the least recent.
    """
    known = read_table(spark, base, "customers").select("customer_id").distinct()
    buyers = (read_table(spark, base, "shop_orders")
              .where(label_is("status", "Completed", "Shipped")).groupBy("customer_id").agg(
                  F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("order_count"),
                  _money(F.sum("order_amount")).alias("revenue"))
              .join(known, "customer_id", "left_semi"))
    rows = _fifth(buyers, "last_order_date", F.trunc("last_order_date", "month"), "recency_score")
    rows = _fifth(rows, "order_count", _octave("order_count"), "frequency_score")
    rows = _fifth(rows, "revenue", _octave("revenue"), "monetary_score")
    return rows.select("customer_id", "last_order_date", "order_count", "revenue", "recency_score",
                       "frequency_score", "monetary_score")


CUSTOMER_RFM_SCORES_SQL = """
WITH b AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
             CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS revenue FROM shop_orders
           WHERE upper(trim(status)) IN ('COMPLETED', 'SHIPPED')
             AND customer_id IN (SELECT customer_id FROM customers) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM b
"""


def campaign_revenue_attribution(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Credit each completed or shipped order to the campaign its customer last clicked.

    Only clicks from ``days`` days before the order up to it count. Clicks and orders of a customer
    are put in order month by month, and the last click of earlier months is carried over, so
    a very active account is spread over several tasks.
    """
    clicks = read_table(spark, base, "app_logs").where(
        (F.col("event_type") == "click") & F.col("campaign_id").isNotNull()
        & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("who"), F.col("logged_at").alias("at"), "campaign_id",
        F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit(False).alias("bought"))
    orders = read_table(spark, base, "shop_orders").where(label_is("status", "Completed", "Shipped"))
    orders = orders.select(F.col("customer_id").alias("who"), F.col("created_at").alias("at"),
                           F.lit(None).cast("bigint").alias("campaign_id"),
                           F.col("order_amount").alias("amount"), F.lit(True).alias("bought"))
    usable = F.col("who").isNotNull() & F.col("at").isNotNull()
    rows = clicks.distinct().unionByName(orders.where(usable)).withColumn("month", month_start("at"))
    click = F.when(~F.col("bought"), F.struct("at", "campaign_id"))
    here = Window.partitionBy("who", "month").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    past = Window.partitionBy("who").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("who", "month").agg(F.max(click).alias("last")).select(
        "who", "month", F.max("last").over(past).alias("earlier"))
    found = rows.withColumn("same", F.max(click).over(here)).where("bought").join(
        carried, ["who", "month"]).withColumn("hit", F.coalesce("same", "earlier"))
    recent = F.col("hit.at") >= F.col("at") - F.expr(f"INTERVAL {int(days)} DAYS")
    credited = found.select(F.when(recent, F.col("hit.campaign_id")).alias("campaign_id"), "amount")
    return credited.unionByName(orders.where(~usable).select("campaign_id", "amount")).groupBy(
        "campaign_id").agg(F.count(F.lit(1)).alias("attributed_orders"),
                           _money(F.sum("amount")).alias("attributed_revenue"))


CAMPAIGN_REVENUE_ATTRIBUTION_SQL = """
WITH o AS (SELECT order_amount, (SELECT campaign_id FROM app_logs l WHERE l.user_id = s.customer_id
             AND l.event_type = 'click' AND l.campaign_id IS NOT NULL AND l.logged_at <= s.created_at
             AND l.logged_at >= s.created_at - INTERVAL 30 DAY
             ORDER BY l.logged_at DESC, l.campaign_id DESC LIMIT 1) AS campaign_id
           FROM shop_orders s WHERE upper(trim(status)) IN ('COMPLETED', 'SHIPPED'))
SELECT campaign_id, count(*) AS attributed_orders,
  CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28,2)) AS attributed_revenue FROM o GROUP BY 1
"""


def signup_purchase_journey(spark: SparkSession, base: str) -> DataFrame:
    """Per signup month: customers who viewed a page, then filled a cart, then purchased.

    Each step is the first event of its kind at or after the step before, so only one
    time per customer is carried from step to step.
    """
    from siftwork.functions.expressions import percent

    customers = read_table(spark, base, "customers").where("signup_date is not null")
    logs = read_table(spark, base, "app_logs").where("user_id is not null")
    reached = customers.select("customer_id", F.col("created_at").alias("since"))
    steps = []
    for event, name in (("page_view", "viewed"), ("add_to_cart", "added_to_cart"),
                        ("purchase", "purchased")):
        events = logs.where(F.col("event_type") == event).select("user_id", "logged_at")
        reached = events.join(reached, (F.col("user_id") == F.col("customer_id"))
                              & (F.col("logged_at") >= F.col("since"))).groupBy("customer_id").agg(
            F.min("logged_at").alias("since"))
        steps.append((name, reached.select("customer_id", F.lit(1).alias(name))))
    rows = customers.select("customer_id", month_start("signup_date").alias("signup_month"))
    for _, step in steps:
        rows = rows.join(step, "customer_id", "left")
    out = rows.groupBy("signup_month").agg(F.count(F.lit(1)).alias("signups"),
                                           *[F.count(name).alias(name) for name, _ in steps])
    return out.withColumn("purchase_rate_pct", percent(F.col("purchased"), F.col("signups")))


SIGNUP_PURCHASE_JOURNEY_SQL = """
WITH v AS (SELECT customer_id, min(logged_at) AS t FROM customers JOIN app_logs ON user_id = customer_id
           WHERE event_type = 'page_view' AND logged_at >= created_at GROUP BY 1),
a AS (SELECT customer_id, min(logged_at) AS t FROM v JOIN app_logs ON user_id = customer_id
      WHERE event_type = 'add_to_cart' AND logged_at >= t GROUP BY 1),
p AS (SELECT customer_id, min(logged_at) AS t FROM a JOIN app_logs ON user_id = customer_id
      WHERE event_type = 'purchase' AND logged_at >= t GROUP BY 1)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(*) AS signups, count(v.t) AS viewed,
  count(a.t) AS added_to_cart, count(p.t) AS purchased,
  CAST(CAST((20000 * count(p.t) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2))
    AS purchase_rate_pct
FROM customers c LEFT JOIN v USING (customer_id) LEFT JOIN a USING (customer_id) LEFT JOIN p USING (customer_id)
WHERE signup_date IS NOT NULL GROUP BY 1
"""
