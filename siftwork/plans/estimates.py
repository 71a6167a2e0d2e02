"""Estimated counts for dashboards: HyperLogLog distinct counts and heavy hitters.

Distinct users are estimated with Spark's DataSketches HLL aggregate
(``hll_sketch_agg``): its sketches merge across partitions, are unchanged by
repeated rows, keep small sets as an exact list of hashes and switch to an HLL
array of ``2 ** LG_K`` buckets (relative standard error about 0.8%) as a set
grows. Movies with a large share of watch minutes are
found with a weighted Misra-Gries summary: every partition keeps at most ``k``
counters, the partition summaries are added up, and the result under-counts a
movie by at most ``total / (k + 1)`` minutes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwork.operators.aggregates import one_row, tagged_ids
from siftwork.sources.storage import shared_root
from siftwork.sources.tables import read_table

LG_K = 14


def distinct_estimate(c: str):
    """Estimated number of distinct non-NULL values of ``c``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), LG_K)).cast("double")


def daily_active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active users per day."""
    logs = read_table(spark, base, "app_logs").where(F.col("user_id").isNotNull())
    return logs.groupBy(F.to_date("logged_at").alias("activity_date")).agg(
        distinct_estimate("user_id").alias("active_users_estimate"))


def funnel_counts_approx(spark: SparkSession, base: str) -> DataFrame:
    """The one-row funnel with estimated distinct counts per stage."""
    stages = {"signups_estimate": (read_table(spark, base, "customers"), "customer_id"),
              "active_users_estimate": (read_table(spark, base, "app_logs"), "user_id"),
              "paying_users_estimate": (read_table(spark, base, "subscriptions"), "user_id")}
    per_stage = tagged_ids(stages).groupBy("__stage").agg(
        distinct_estimate("__id").alias("__est"))
    out = one_row(per_stage, list(stages), "__est", 0.0)
    rate = F.when(F.col("signups_estimate") > 0,
                  F.lit(100.0) * F.col("paying_users_estimate") / F.col("signups_estimate"))
    return out.withColumn("paying_conversion_rate", rate)


_SUMMARY = T.StructType([T.StructField("movie_id", T.LongType()),
                         T.StructField("minutes", T.LongType())])


def _misra_gries(k: int):
    """Per-partition weighted Misra-Gries over (movie_id, minutes) Arrow batches.

    Each batch is added up per movie with pandas, merged into the running
    summary, and the summary is cut back to ``k`` counters by subtracting the
    (k+1)-th largest counter from all of them. Memory stays at one batch plus
    ``k`` counters. The partition's exact total is emitted with a NULL movie id.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            b = b.dropna(subset=["minutes"])
            if b.empty:
                continue
            total += int(b["minutes"].sum())
            part = b.groupby("movie_id")["minutes"].sum().astype("int64")
            summary = summary.add(part, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"movie_id": summary.index.astype("int64"),
                            "minutes": summary.values.astype("int64")})
        tot = pd.DataFrame({"movie_id": pd.array([None], dtype="Int64"),
                            "minutes": [total]})
        yield pd.concat([out, tot], ignore_index=True)
    return run


def top_movies_approx(spark: SparkSession, base: str, share: float = 0.01,
                      counters: int = 20000) -> DataFrame:
    """Movies holding at least ``share`` of all watch minutes, with estimated minutes.

    Repeated deliveries are dropped first. The estimate is a lower bound off
    by at most ``total / (counters + 1)``; a movie is reported when its estimate
    reaches ``share * total`` less that bound, so no qualifying movie is missed.
    """
    views = read_table(spark, base, "watch_history").dropDuplicates().select(
        "movie_id", F.col("watch_time_minutes").alias("minutes"))
    summaries = views.mapInPandas(_misra_gries(counters), _SUMMARY)
    # Partition summaries added up per movie; the NULL movie holds the exact
    # total. The merged table (at most counters x partitions rows) is
    # checkpointed so that the data pass runs once for both uses below.
    shared_root(spark)
    merged = summaries.groupBy("movie_id").agg(F.sum("minutes").alias("__m")).checkpoint(
        eager=True)
    total = merged.where(F.col("movie_id").isNull()).select("__m").scalar()
    est = merged.where(F.col("movie_id").isNotNull())
    slack = total / F.lit(counters + 1)
    return est.where(F.col("__m") >= F.lit(share) * total - slack).select(
        "movie_id", F.col("__m").cast("double").alias("est_minutes"),
        (F.col("__m") / total).cast("double").alias("share"))
