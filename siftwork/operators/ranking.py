"""Ranks, top-k per group and latest rows.

A rank filter (``row_number() <= k``) is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle: each input partition keeps
at most ``k`` rows per group before anything moves, so a hot group never
reaches one task whole.

Full rankings (every row gets its rank) are computed from counts instead of one
window per group: the rank of a row is the number of rows ahead of it, which
comes from a per-(group, value) count table plus a window over that much
smaller table. Only rows that tie on every sort key share a window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.operators.joins import join_on_keys


def top_n(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in the given total order.

    ``order_by`` must be a total order (end it with a unique column) for the
    result to be deterministic.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    out = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rank_col:
        return out.withColumnRenamed("__rn", rank_col)
    return out.drop("__rn")


def ranks_by_value(df: DataFrame, by: Sequence[str], value: str, tie_break: str,
                   kinds: Sequence[str] = ("row_number", "dense_rank", "rank"),
                   tie_width: int = 1 << 16) -> DataFrame:
    """Rank rows within ``by`` groups by ``value`` descending, NULL values last.

    ``row_number`` orders ties by ``tie_break`` ascending; ``dense_rank`` and
    ``rank`` give equal values the same rank, without or with gaps. NULL values
    all share the last rank.

    The plan: count rows per (group, value); over that table, a window gives
    for each value the number of rows with a higher value (``rank - 1``) and the
    number of higher distinct values (``dense_rank - 1``); the counts are joined
    back on (group, value). ``row_number`` adds each row's position among its
    ties: a running count in ``tie_break`` order inside (group, value),
    bucketed by ``floor(tie_break / tie_width)`` so that a value shared by a
    large share of the rows is numbered by many tasks. ``tie_break`` must be a
    unique integer column.
    """
    grp = [F.col(b) for b in by]
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__cnt"))
    w = (Window.partitionBy(*grp).orderBy(F.col(value).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        *by, value,
        F.coalesce(F.sum("__cnt").over(w), F.lit(0)).alias("__ahead"),
        F.count(F.lit(1)).over(w).alias("__values_ahead"))
    joined = join_on_keys(df, counts, [*by, value])
    if "row_number" in kinds:
        from siftwork.operators.sequences import running_sum

        joined = running_sum(joined.withColumn("__one", F.lit(1)), "__one", [tie_break],
                             "__pos", by=[*by, value], frame="rows",
                             bucket=F.floor(F.col(tie_break) / F.lit(tie_width)),
                             result_type="bigint")
        joined = joined.withColumn(
            "row_number", (F.col("__ahead") + F.col("__pos")).cast("int")).drop("__one", "__pos")
    if "dense_rank" in kinds:
        joined = joined.withColumn("dense_rank", (F.col("__values_ahead") + 1).cast("int"))
    if "rank" in kinds:
        joined = joined.withColumn("rank", (F.col("__ahead") + 1).cast("int"))
    return joined.drop("__ahead", "__values_ahead")


def at_group_max(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Every row that carries its group's largest ``value`` (ties all kept).

    Rows with a NULL key or value are dropped first. The maxima come from an
    aggregation with partial aggregation, joined back on the group key.
    """
    rows = df.where(F.col(value).isNotNull())
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    tops = rows.groupBy(*by).agg(F.max(value).alias("__max"))
    return (rows.join(tops, list(by), "inner")
            .where(F.col(value) == F.col("__max")).drop("__max"))
