"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.sources.storage import shared_root


def settled(df: DataFrame) -> DataFrame:
    """The rows from the shared checkpoint folder, so that what reads them does not repeat the work before."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _low(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable over ``links`` (``a``, ``b``),
    for every id in a link to another one.

    Each round hangs larger neighbours, then smaller ones, on the smallest id next to them,
    which turns every component into a star in a number of rounds that grows with the
    logarithm of its size. Rows never exceed the number of links, and a round is settled
    before the next one reads it.
    """
    stars = settled(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        both = stars.union(stars.select("v", "u"))
        large = (both.join(_low(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        small = large.join(_low(large), "u")
        stars = settled(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == seen:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                stars.select("v", "v").distinct())
        seen = now
