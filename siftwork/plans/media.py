"""Video-service jobs over ``watch_history``. Viewing sessions are delivered more
than once now and then, so rows identical in every column count once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import month_start
from siftwork.operators.likeness import nearest_items, suggestions
from siftwork.operators.ranking import top_n
from siftwork.operators.reshape import pivot_sum
from siftwork.sources.tables import read_table


def distinct_views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watch_history").dropDuplicates()


def watch_totals(views: DataFrame) -> DataFrame:
    """Per (user, movie): total minutes (NULL if all NULL) and the latest viewing."""
    return views.groupBy("user_id", "movie_id").agg(
        F.sum("watch_time_minutes").alias("total_watch_time"),
        F.max("watched_at").alias("last_watched"))


def top_aggregate_per_group(spark: SparkSession, base: str) -> DataFrame:
    """Each user's most-watched movie, ties to the most recent viewing, then lowest id."""
    totals = watch_totals(distinct_views(spark, base))
    best = top_n(totals, ["user_id"], [F.col("total_watch_time").desc_nulls_last(),
                                       F.col("last_watched").desc(), F.col("movie_id").asc()], 1)
    return best.select("user_id", "movie_id", "total_watch_time").orderBy("user_id")


TOP_AGGREGATE_PER_GROUP_SQL = """
WITH t AS (SELECT user_id, movie_id, CAST(sum(watch_time_minutes) AS BIGINT) AS total_watch_time,
                  max(watched_at) AS last_watched
           FROM (SELECT DISTINCT * FROM watch_history) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_watch_time DESC NULLS LAST,
                                   last_watched DESC, movie_id) AS rn FROM t)
SELECT user_id, movie_id, total_watch_time FROM k WHERE rn = 1 ORDER BY user_id
"""

_DEVICES = {"ios": "ios_minutes", "android": "android_minutes", "web": "web_minutes",
            "desktop": "desktop_minutes", "tv": "tv_minutes"}


def watch_time_by_device_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Minutes watched per month, one column per device kind (trimmed, lower-cased)."""
    v = distinct_views(spark, base)
    return pivot_sum(v, [month_start("watched_at").alias("watch_month")],
                     F.lower(F.trim("device_type")), "watch_time_minutes", _DEVICES,
                     result_type="bigint")


WATCH_TIME_BY_DEVICE_PIVOT_SQL = "SELECT CAST(date_trunc('month', watched_at) AS DATE) AS watch_month,\n" + \
    ",\n".join(f"  CAST(coalesce(sum(CASE WHEN lower(trim(device_type)) = '{k}' "
               f"THEN watch_time_minutes END), 0) AS BIGINT) AS {v}" for k, v in _DEVICES.items()) + \
    "\nFROM (SELECT DISTINCT * FROM watch_history) GROUP BY 1"


def top_movies_monthly(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most-watched movies of each month by total minutes."""
    v = distinct_views(spark, base)
    per = v.groupBy(month_start("watched_at").alias("watch_month"), "movie_id").agg(
        F.coalesce(F.sum("watch_time_minutes"), F.lit(0)).cast("bigint").alias("total_minutes"))
    best = top_n(per, ["watch_month"], [F.col("total_minutes").desc(), F.col("movie_id").asc()], n,
                 rank_col="movie_rank")
    return best.select("watch_month", F.col("movie_rank").cast("int").alias("movie_rank"),
                       "movie_id", "total_minutes")


TOP_MOVIES_MONTHLY_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', watched_at) AS DATE) AS watch_month, movie_id,
                  CAST(coalesce(sum(watch_time_minutes), 0) AS BIGINT) AS total_minutes
           FROM (SELECT DISTINCT * FROM watch_history) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY watch_month ORDER BY total_minutes DESC, movie_id)
             AS rn FROM t)
SELECT watch_month, CAST(rn AS INTEGER) AS movie_rank, movie_id, total_minutes FROM k WHERE rn <= 10
"""


def movie_recommendations(spark: SparkSession, base: str, neighbours: int = 50, n: int = 10) -> DataFrame:
    """Up to ``n`` movies that each viewer has not seen, from what viewers of the same movies watched.

    Two movies are as similar as the share of their viewers who watched both. A movie counts for those that
    have it among their ``neighbours`` most similar ones.
    """
    seen = read_table(spark, base, "watch_history").select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("item")).distinct()
    best = suggestions(seen, nearest_items(seen, neighbours), n)
    return best.select(F.col("user").alias("user_id"), F.col("rank").alias("movie_rank"), F.col("item").alias("movie_id"),
                       (F.col("score") * F.lit(Decimal("0.000000001"))).cast("decimal(28,9)").alias("score"))


MOVIE_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM watch_history),
v AS (SELECT movie_id, count(*) AS n FROM s GROUP BY 1),
b AS (SELECT x.movie_id AS a, y.movie_id AS b, count(*) AS n FROM s x JOIN s y USING (user_id)
      WHERE x.movie_id <> y.movie_id GROUP BY 1, 2),
i AS (SELECT a, b, CAST((2000000000 * b.n + (va.n + vb.n - b.n)) // (2 * (va.n + vb.n - b.n)) AS DECIMAL(18,0))
             * CAST(0.000000001 AS DECIMAL(10,9)) AS similarity
      FROM b JOIN v va ON va.movie_id = a JOIN v vb ON vb.movie_id = b),
k AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS r FROM i WHERE similarity > 0),
c AS (SELECT s.user_id, k.b AS movie_id, CAST(sum(similarity) AS DECIMAL(28,9)) AS score
      FROM s JOIN k ON k.a = s.movie_id AND r <= 50 GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS r
      FROM c ANTI JOIN s USING (user_id, movie_id))
SELECT user_id, CAST(r AS INTEGER) AS movie_rank, movie_id, score FROM t WHERE r <= 10
"""
