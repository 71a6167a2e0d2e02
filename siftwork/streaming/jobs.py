"""Streaming versions of the daily tables, kept up to date as raw files land.

Each job reads the files landed in a folder, keeps its aggregation state in
the checkpoint folder ``<out>/_checkpoint`` and maintains the output table
``<out>/table``. A run processes what has landed and stops; the next run
resumes from the checkpoint. After the whole table has landed the output
equals the batch job of the same name. Repeated deliveries are dropped by
Spark's streaming de-duplication, whose state keeps every row seen, however
far apart the copies arrive; the session job keeps a hash of each row with its
sessions instead. No job uses a watermark that would drop late rows except the
hourly watermark job, whose purpose that is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from siftwork.functions.expressions import label_is
from siftwork.plans import growth, rollups
from siftwork.streaming.io import (ChangelogAppend, PartitionUpsert, as_instant, compact_changelog,
                                   from_micros, landing_stream, latest_per_key, micros, run_until_caught_up)


#: Changelog tables: stored columns, key, and which rows are current.
CHANGELOGS = {
    "watch_totals": ("user_id bigint, movie_id bigint, total_watch_time bigint, "
                     "last_watched timestamp_ntz", ["user_id", "movie_id"], None),
    "login_latest": ("user_id bigint, device_type string, login_timestamp timestamp_ntz",
                     ["user_id"], None),
    "session_windows": ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                        "event_count bigint, purchase_count bigint, removed boolean",
                        ["user_id", "session_start"], "not removed"),
}


def _paths(out: str) -> tuple[str, str]:
    return os.path.join(out, "table"), os.path.join(out, "_checkpoint")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _with_month(date_col: str):
    """Adds the output partition of day-keyed tables: the month of ``date_col``.

    Month folders keep the file count low; a batch rewrites the months it
    touched, keeping their unchanged days.
    """
    def add(b: DataFrame) -> DataFrame:
        return b.withColumn("month", F.trunc(date_col, "month"))
    return add


def campaign_counts_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                           files_per_batch: int | None = None,
                           state_partitions: int | None = None) -> DataFrame:
    """Clicks and purchases per campaign and day, updated day by day as logs land."""
    table, ckpt = _paths(out)
    logs = landing_stream(spark, landing, "app_logs", glob, files_per_batch)
    counts = (logs.where(F.col("campaign_id").isNotNull()).dropDuplicates()
              .groupBy("campaign_id", F.to_date("logged_at").alias("activity_date")).agg(
                  F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
                  F.count(F.when(F.col("event_type") == "purchase", 1)).alias("conversions")))
    run_until_caught_up(counts, PartitionUpsert(table, ["campaign_id", "activity_date"], "month",
                                                _with_month("activity_date")), ckpt,
                        state_partitions=state_partitions)
    return _read(spark, table, "campaign_id bigint, activity_date date, clicks bigint, "
                               "conversions bigint, month date").select(
        "campaign_id", "activity_date", "clicks", "conversions")


def daily_active_users_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                              files_per_batch: int | None = None,
                              state_partitions: int | None = None) -> DataFrame:
    """Exact distinct users and distinct events per day, as logs land.

    Two streams share the landing folder: one counts distinct rows per day,
    the other distinct (day, user) pairs, each with its own de-duplication
    state and output table; the result joins the two tables by day.
    """
    ev_table, ev_ckpt = _paths(os.path.join(out, "events"))
    us_table, us_ckpt = _paths(os.path.join(out, "users"))
    logs = landing_stream(spark, landing, "app_logs", glob, files_per_batch)
    events = logs.dropDuplicates().groupBy(F.to_date("logged_at").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"))
    users = (logs.where(F.col("user_id").isNotNull())
             .select(F.to_date("logged_at").alias("activity_date"), "user_id")
             .dropDuplicates().groupBy("activity_date")
             .agg(F.count(F.lit(1)).alias("active_users")))
    run_until_caught_up(events, PartitionUpsert(ev_table, ["activity_date"], "month",
                                                _with_month("activity_date")), ev_ckpt,
                        state_partitions=state_partitions)
    run_until_caught_up(users, PartitionUpsert(us_table, ["activity_date"], "month",
                                               _with_month("activity_date")), us_ckpt,
                        state_partitions=state_partitions)
    ev = _read(spark, ev_table, "activity_date date, events bigint, month date")
    us = _read(spark, us_table, "activity_date date, active_users bigint, month date").drop("month")
    j = ev.join(us, "activity_date", "left")
    return j.select("activity_date",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                    "events")


def order_revenue_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                         files_per_batch: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """The daily sales table, updated date by date as orders land, late ones included."""
    table, ckpt = _paths(out)
    orders = landing_stream(spark, landing, "shop_orders", glob, files_per_batch)
    daily = orders.where(label_is("status", "Completed", "Shipped")).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").alias("daily_revenue"))

    def finish(b: DataFrame) -> DataFrame:
        b = b.withColumn("daily_revenue", F.coalesce("daily_revenue", F.lit(0)).cast(
            "decimal(28,2)"))
        return _with_month("order_date")(b)

    run_until_caught_up(daily, PartitionUpsert(table, ["order_date"], "month", finish), ckpt,
                        state_partitions=state_partitions)
    return _read(spark, table, "order_date date, order_count bigint, daily_revenue decimal(28,2), "
                               "month date").select("order_date", "order_count", "daily_revenue")


def watch_totals_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                        files_per_batch: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Total minutes and last viewing per (user, movie), updated as viewings land.

    The table is a changelog of the changed pairs of each batch; the current
    totals are the latest row per pair.
    """
    table, ckpt = _paths(out)
    views = landing_stream(spark, landing, "watch_history", glob, files_per_batch)
    totals = views.dropDuplicates().groupBy("user_id", "movie_id").agg(
        F.sum("watch_time_minutes").alias("total_watch_time"),
        F.max("watched_at").alias("last_watched"))

    schema, keys, _ = CHANGELOGS["watch_totals"]
    run_until_caught_up(totals, ChangelogAppend(table, schema), ckpt, state_partitions=state_partitions)
    return latest_per_key(spark, table, schema, keys)


def login_latest_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                        files_per_batch: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Each user's latest login, kept current as logs land; a late, older login never wins.

    The latest login is the smallest of (minus time, NULL-id flag, minus log id,
    device), a total order that a streaming ``min`` keeps per user.
    """
    table, ckpt = _paths(out)
    logs = landing_stream(spark, landing, "app_logs", glob, files_per_batch)
    logins = logs.where((F.col("event_type") == "login") & F.col("user_id").isNotNull())
    rank = F.struct((-micros("logged_at")).alias("t"),
                    F.col("log_id").isNull().cast("int").alias("no_id"),
                    (-F.col("log_id")).alias("id"), F.col("device_type").alias("device"),
                    F.col("logged_at").alias("at"))
    best = logins.groupBy("user_id").agg(F.min(rank).alias("best"))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("user_id", F.col("best.device").alias("device_type"),
                        F.col("best.at").alias("login_timestamp"))

    schema, keys, _ = CHANGELOGS["login_latest"]
    run_until_caught_up(best, ChangelogAppend(table, schema, finish), ckpt,
                        state_partitions=state_partitions)
    return latest_per_key(spark, table, schema, keys)


def hourly_events_watermark_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                                   files_per_batch: int | None = None,
                                   state_partitions: int | None = None,
                                   delay: str = "6 hours") -> DataFrame:
    """Hourly event counts that drop rows arriving behind a ``delay`` event-time watermark.

    The watermark trails the latest event time seen by ``delay``; an hour is
    written once the watermark passes its end, and rows for hours already
    closed are dropped. Repeated deliveries count once; the rows remembered for that
    are forgotten once the watermark has passed them. Hours that the watermark has not
    yet passed, the last ones of the feed, are not in the table. The table is Spark's
    exactly-once Parquet file sink.
    """
    table, ckpt = _paths(out)
    logs = landing_stream(spark, landing, "app_logs", glob, files_per_batch)
    timed = logs.withColumn("__t", as_instant("logged_at")).withWatermark("__t", delay).dropDuplicates()
    hourly = timed.groupBy(F.window("__t", "1 hour")).agg(F.count(F.lit(1)).alias("events"))
    hourly = hourly.select(from_micros(F.unix_micros(F.col("window.start"))).alias("hour_start"),
                           "events")
    run_until_caught_up(hourly, None, ckpt, output_mode="append", path=table,
                        state_partitions=state_partitions)
    return _read(spark, table, "hour_start timestamp_ntz, events bigint")


#: Groups of users whose sessions are kept together, fixed for the life of a checkpoint.
USER_GROUPS = 1024
_SESSION_OUT = ("user_id bigint, start_us bigint, end_us bigint, event_count bigint, purchase_count bigint, "
                "removed boolean")


def _session_update(gap_us: int):
    """State update for a group of users: merge their new rows into the stored sessions.

    The state holds the group's sessions as the bytes of five integer columns: user, start,
    end, events, purchases; and in order the hashes of all rows seen, so that a repeated
    delivery counts once. New rows become one-row sessions; everything is sorted by user
    and start, and a new session begins with each user and wherever a start lies more than
    ``gap_us`` after the latest end before it. All users of the group are merged by the same
    array operations, so neither many users nor many rows of one user cost a Python
    loop. Sessions that are new or changed are emitted, and a stored session that
    was absorbed by an earlier one is emitted once more, marked removed.
    """
    def update(key, frames: Iterator[pd.DataFrame], state):
        new = pd.concat(list(frames), ignore_index=True)
        old, seen = (np.frombuffer(b, dtype=np.int64) for b in (state.get if state.exists else (b"", b"")))
        old = old.reshape(5, -1)
        hashes, at = np.unique(new["row"].to_numpy(dtype=np.int64), return_index=True)
        place = np.searchsorted(seen, hashes)
        fresh = place == np.searchsorted(seen, hashes, side="right")
        new, seen = new.iloc[at[fresh]], np.insert(seen, place[fresh], hashes[fresh])
        t = new["t"].to_numpy(dtype=np.int64)
        rows = np.concatenate([old, np.stack([new["user_id"].to_numpy(dtype=np.int64), t, t, np.ones_like(t),
                                              new["purchase"].to_numpy(dtype=np.int64)])], axis=1)
        order = np.lexsort((rows[2], rows[1], rows[0]))
        users, starts, ends, events, purchases = rows[:, order]
        stored = order < old.shape[1]
        begins = np.r_[True, users[1:] != users[:-1]]
        # the latest end so far of each user: a higher user's ends outrank all of the one before
        times, rank = np.unique(ends, return_inverse=True)
        base = np.cumsum(begins) * len(times)
        reach = times[np.maximum.accumulate(base + rank) - base]
        begins[1:] |= starts[1:] - reach[:-1] > gap_us
        first = np.flatnonzero(begins)
        merged = np.stack([users[first], starts[first], np.maximum.reduceat(ends, first),
                           np.add.reduceat(events, first), np.add.reduceat(purchases, first)])
        state.update((merged.tobytes(), seen.tobytes()))
        changed = merged[:, np.logical_or.reduceat(~stored, first)]
        absorbed = stored & (starts != merged[1][np.cumsum(begins) - 1])
        gone = np.stack([users, starts, ends, events, purchases])[:, absorbed]
        out = pd.DataFrame(np.concatenate([changed, gone], axis=1).T,
                           columns=["user_id", "start_us", "end_us", "event_count", "purchase_count"])
        out["removed"] = np.arange(len(out)) >= changed.shape[1]
        yield out
    return update


def session_windows_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                           files_per_batch: int | None = None,
                           state_partitions: int | None = None,
                           gap_minutes: int = 30) -> DataFrame:
    """User sessions (split at silences over ``gap_minutes``) maintained as logs land.

    A custom stateful operator keeps the sessions of groups of users; a late row can
    extend or join sessions already written. The table is a changelog keyed
    by (user, session start): changed sessions are appended, and a session
    absorbed into an earlier one is appended once more as removed, so the
    current sessions are the latest row per key that is not removed.
    """
    table, ckpt = _paths(out)
    logs = landing_stream(spark, landing, "app_logs", glob, files_per_batch)
    rows = logs.where(F.col("user_id").isNotNull()).select(
        "user_id", micros("logged_at").alias("t"), (F.col("event_type") == "purchase").cast("long").alias("purchase"),
        F.xxhash64(*logs.columns, *[F.col(c).isNull() for c in logs.columns]).alias("row"),
        F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"))
    sessions = rows.groupBy("users").applyInPandasWithState(
        _session_update(gap_minutes * 60 * 1_000_000), _SESSION_OUT, "sessions binary, seen binary", "update",
        GroupStateTimeout.NoTimeout)

    def finish(b: DataFrame) -> DataFrame:
        return b.select("user_id", from_micros("start_us").alias("session_start"),
                        from_micros("end_us").alias("session_end"), "event_count",
                        "purchase_count", "removed")

    schema, keys, current = CHANGELOGS["session_windows"]
    run_until_caught_up(sessions, ChangelogAppend(table, schema, finish), ckpt,
                        state_partitions=state_partitions)
    return latest_per_key(spark, table, schema, keys).where(current).drop("removed")


def compact_stream_tables(spark: SparkSession, outs: dict[str, str]) -> DataFrame:
    """Rewrite the changelogs of streams to their current rows, so that reading them no longer
    scans all history.

    ``outs`` names the ``out`` folder of each stream to compact: ``login_latest``, ``watch_totals``,
    ``session_windows``. Returns ``table_name`` and ``stored_rows``, the rows each holds now.
    """
    counts = []
    for name, out in outs.items():
        schema, keys, current = CHANGELOGS[name]
        counts.append((name, compact_changelog(spark, _paths(out)[0], schema, keys,
                                               F.expr(current) if current else None)))
    return spark.createDataFrame(counts, "table_name string, stored_rows bigint")


# Checking queries: after the whole table has landed, each stream's table
# equals the result of the batch job it maintains.
CAMPAIGN_COUNTS_STREAM_SQL = rollups.CAMPAIGN_DAILY_ROLLUP_SQL
DAILY_ACTIVE_USERS_STREAM_SQL = growth.DAILY_ACTIVE_USERS_SQL
ORDER_REVENUE_STREAM_SQL = rollups.DAILY_SALES_ROLLUP_SQL
LOGIN_LATEST_STREAM_SQL = growth.LATEST_ROW_PER_KEY_SQL
SESSION_WINDOWS_STREAM_SQL = growth.SESSION_SUMMARY_SQL
WATCH_TOTALS_STREAM_SQL = """
SELECT user_id, movie_id, CAST(sum(watch_time_minutes) AS BIGINT) AS total_watch_time,
       max(watched_at) AS last_watched
FROM (SELECT DISTINCT * FROM watch_history) GROUP BY 1, 2
"""
