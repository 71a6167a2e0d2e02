"""Which steps users commonly take one after another within an app session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.expressions import percent
from siftwork.plans.growth import SESSION_SUMMARY_SQL, session_summary
from siftwork.plans.sqlbits import pct
from siftwork.sources.storage import shared_root
from siftwork.sources.tables import read_table

_SESSION = ["user_id", "session_start"]


def _steps(logs: DataFrame, sessions: DataFrame, longest: int) -> DataFrame:
    """Per session, instant and event type: how many events, counted up to ``longest``."""
    days = sessions.withColumn("day", F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))))
    rows = logs.withColumn("day", F.to_date("logged_at")).join(days, ["user_id", "day"])
    rows = rows.where(F.col("logged_at").between(F.col("session_start"), F.col("session_end")))
    return rows.groupBy(*_SESSION, F.col("logged_at").alias("at"), "event_type").agg(
        F.least(F.count(F.lit(1)), F.lit(longest)).alias("events"))


def frequent_event_paths(spark: SparkSession, base: str, share_pct: int = 1, longest: int = 5) -> DataFrame:
    """Sequences of two to ``longest`` event types that many users have in a session, other events between.

    Paths grow one step at a time. For each session and path only the earliest instant at which the path is
    complete is kept, and the next step is looked up from there. Paths that fewer than ``share_pct``
    percent of the users have are dropped before they grow, since no longer one can have more.
    Events at one instant count in either order. The event types tried are those of that many users, so
    their list stays short.
    """
    shared_root(spark)
    logs = read_table(spark, base, "app_logs").where(F.col("user_id").isNotNull()).dropDuplicates()
    sessions = session_summary(spark, base).where("event_count >= 2").select(*_SESSION, "session_end")
    steps = _steps(logs, sessions, longest).checkpoint()
    users = steps.agg(F.count_distinct("user_id")).first()[0]

    def common(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, "user_id").distinct().groupBy(key).agg(
            F.count(F.lit(1)).alias("user_count")).where(F.col("user_count") * 100 >= share_pct * users)

    types = [r["event_type"] for r in common(steps.where("event_type is not null"), "event_type").collect()]
    later = Window.partitionBy(*_SESSION).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    here = lambda name: F.coalesce(F.try_element_at("here", F.lit(name)), F.lit(0))
    instants = steps.where(F.col("event_type").isin(types)).groupBy(*_SESSION, "at").agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "events"))).alias("here"))
    following = instants.select(*_SESSION, "at", F.array(*[F.struct(
        F.lit(t).alias("step"), here(t).alias("events"), F.min(F.when(here(t) > 0, F.col("at"))).over(later).alias("next"))
        for t in types]).alias("steps") if types else F.expr(
            "cast(array() as array<struct<step:string,events:bigint,next:timestamp_ntz>>)").alias("steps")).checkpoint()

    # "used" lists the steps taken at the last instant
    ends = steps.where(F.col("event_type").isin(types)).groupBy(*_SESSION, "event_type").agg(F.min("at").alias("at"))
    ends = ends.select(*_SESSION, "at", F.array("event_type").alias("path"), F.array("event_type").alias("used"))
    found = []
    for _ in range(longest - 1):
        tried = ends.join(following, [*_SESSION, "at"]).select("*", F.inline("steps"))
        taken = F.size(F.filter("used", lambda u: u == F.col("step")))
        stays = taken < F.col("events")
        ends = tried.select(
            *_SESSION, F.when(stays, F.col("at")).otherwise(F.col("next")).alias("at"),
            F.concat("path", F.array("step")).alias("path"),
            F.when(stays, F.concat("used", F.array("step"))).otherwise(F.array("step")).alias("used"))
        ends = ends.where("at is not null").checkpoint()
        found.append(common(ends, "path"))
        ends = ends.join(found[-1].select("path"), "path", "left_semi")
    return reduce(DataFrame.union, found).select(
        "path", "user_count", percent(F.col("user_count"), F.lit(users)).alias("user_share_pct"))


FREQUENT_EVENT_PATHS_SQL = f"""
WITH RECURSIVE s AS (SELECT * FROM ({SESSION_SUMMARY_SQL}) WHERE event_count >= 2),
u AS (SELECT count(DISTINCT user_id) AS n FROM s),
e AS (SELECT l.user_id, s.session_start, l.logged_at AS t, l.event_type AS e, row_number() OVER () AS r
      FROM (SELECT DISTINCT * FROM app_logs) l JOIN s
        ON l.user_id = s.user_id AND l.logged_at BETWEEN s.session_start AND s.session_end),
p AS (SELECT user_id, session_start, t, [e] AS path, [r] AS used FROM e
      UNION ALL SELECT p.user_id, p.session_start, e.t, list_append(path, e.e), list_append(used, e.r)
      FROM p JOIN e ON e.user_id = p.user_id AND e.session_start = p.session_start AND e.t >= p.t
        AND NOT list_contains(used, e.r) WHERE len(path) < 5),
k AS (SELECT path, count(DISTINCT user_id) AS user_count FROM p WHERE len(path) >= 2 GROUP BY path)
SELECT path, user_count, {pct('user_count', 'n')} AS user_share_pct FROM k, u WHERE 100 * user_count >= n
"""
