"""Trees stored as adjacency lists: (id, parent_id) with a NULL parent at the roots.

Every row points at an ancestor, at first its parent. In each round a row takes
over the pointer of the row it points at, which doubles the distance, so the
number of rounds grows with the logarithm of the depth. A row is finished when
its pointer leaves the tree at the top or at a parent id that names nobody. As
long as deeper rows are left, some row finishes in every round, so rows that are
still open after a round in which none finished are on or below a cycle. Each
round is written to the session's checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.sources.storage import shared_root

ROOT, DANGLING = "root", "dangling"


def climb(df: DataFrame, id_col: str, parent_col: str, with_chain: bool = False) -> DataFrame:
    """Where each row's chain of parents ends.

    Returns ``__id``, ``__end`` (``'root'``, ``'dangling'`` or NULL for a cycle), ``__steps`` from
    the row to that end, and with ``with_chain`` the ids passed, from the end down to the
    row. Ids are assumed unique.
    """
    shared_root(df.sparkSession)
    rows = df.select(F.col(id_col).alias("__id"), F.col(parent_col).alias("__up"))
    ids = rows.select(F.col("__id").alias("__up"), F.lit(True).alias("__known")).where(
        "__up is not null")
    rows = rows.join(ids, "__up", "left").select(
        "__id", F.when(F.col("__known"), F.col("__up")).alias("__up"),
        F.when(F.col("__up").isNull(), ROOT).when(F.col("__known").isNull(), DANGLING).alias("__end"),
        F.when(F.col("__up").isNull(), 0).otherwise(1).cast("bigint").alias("__steps"),
        *([F.array("__id").alias("chain")] if with_chain else [])).checkpoint()
    left = rows.where("__up is not null").count()
    while left:
        above = rows.select(*[F.col(c).alias(f"{c}_2") for c in rows.columns])
        moved = rows.where("__up is not null").join(above, F.col("__up") == F.col("__id_2"))
        moved = moved.select(
            "__id", F.col("__up_2").alias("__up"), F.col("__end_2").alias("__end"),
            (F.col("__steps") + F.col("__steps_2")).alias("__steps"),
            *([F.concat("chain_2", "chain").alias("chain")] if with_chain else []))
        rows = rows.where("__up is null").unionByName(moved).checkpoint()
        before, left = left, rows.where("__up is not null").count()
        if left == before:
            break
    return rows.drop("__up")


def hierarchy_levels(df: DataFrame, id_col: str, parent_col: str,
                     with_chain: bool = False) -> DataFrame:
    """Level of every row reachable from a root (NULL parent), roots at level 1.

    Returns ``id_col``, ``level`` as BIGINT, and with ``with_chain`` the list of
    ids from the root down to the row itself. Ids are assumed unique.
    """
    reached = climb(df, id_col, parent_col, with_chain).where(F.col("__end") == ROOT)
    return reached.select(F.col("__id").alias(id_col), (F.col("__steps") + 1).alias("level"),
                          *(["chain"] if with_chain else []))


def cut_off_rows(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows whose chain of parents never reaches a root, with the reason.

    ``'dangling manager'`` when the chain reaches a parent id that names no
    row, ``'cycle'`` when it comes back to a row already on it.
    """
    cut = climb(df, id_col, parent_col).where(F.col("__end").isNull() | (F.col("__end") != ROOT))
    return cut.select(F.col("__id").alias(id_col), F.when(
        F.col("__end") == DANGLING, F.lit("dangling manager")).otherwise(F.lit("cycle")).alias("reason"))


def report_counts(levels: DataFrame, df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Direct and total reports of every reachable row.

    ``levels`` holds the reachable rows, from :func:`hierarchy_levels`. In round k each row
    knows its reports within 2^k levels and the ancestor 2^k levels above it, adds its
    own number to that ancestor's, and then both distances double. No chain of ancestors
    is written out.
    """
    tree = df.select(F.col(id_col).alias("__id"), F.col(parent_col).alias("__up")).join(
        levels.select(F.col(id_col).alias("__id")), "__id", "left_semi")
    direct = tree.groupBy(F.col("__up").alias("__id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    rows = tree.withColumn("__size", F.lit(1).cast("bigint")).checkpoint()
    while not rows.where("__up is not null").isEmpty():
        gained = rows.where("__up is not null").groupBy(F.col("__up").alias("__id")).agg(
            F.sum("__size").alias("__more"))
        above = rows.select(F.col("__id").alias("__up"), F.col("__up").alias("__next"))
        rows = rows.join(gained, "__id", "left").join(above, "__up", "left").select(
            "__id", F.col("__next").alias("__up"),
            (F.col("__size") + F.coalesce("__more", F.lit(0))).alias("__size")).checkpoint()
    return rows.join(direct, "__id", "left").select(
        F.col("__id").alias(id_col),
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
        (F.col("__size") - 1).alias("total_reports"))
