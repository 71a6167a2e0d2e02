"""Grouped summaries: thresholds against means, conversion rates, funnels, revenue.

Every aggregate here is split by Spark into a partial aggregation before the
shuffle and a final one after it, so a hot group costs one partial row per
input partition, not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.expressions import percent


def above_mean(df: DataFrame, value: str, by: Sequence[str] = (),
               factor_num: int = 1, factor_den: int = 1) -> DataFrame:
    """Rows whose ``value`` is strictly above ``factor`` times the mean of its group.

    The test is made exactly, without dividing: ``value * n * den > sum * num``,
    where ``n`` and ``sum`` count and add the non-NULL values of the group. With
    no ``by`` the group is the whole table: ``n`` and ``sum`` are scalar
    subqueries over one aggregated row. With ``by`` the per-group statistics are
    joined back on the group key.
    """
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("__n"), F.sum(value).alias("__sum"))
    if by:
        rows = df.join(stats, list(by), "inner")
        n, total = F.col("__n"), F.col("__sum")
    else:
        rows = df
        n, total = stats.select("__n").scalar(), stats.select("__sum").scalar()
    lhs = F.col(value).cast("decimal(38,2)") * n * F.lit(factor_den)
    rhs = total.cast("decimal(38,2)") * F.lit(factor_num)
    out = rows.where(F.col(value).isNotNull() & (lhs > rhs))
    return out.drop("__n", "__sum") if by else out


def conversion_rate(cohort: DataFrame, conversions: DataFrame, user: str, by: str,
                    converted: Column | None = None, cohort_user: str | None = None,
                    unique_cohort: bool = False) -> DataFrame:
    """Cohort rows per ``by`` value, how many distinct cohort users converted, and the rate.

    ``converted`` selects the qualifying conversion rows. The converting users
    are reduced to a distinct set before the join, so the join carries one row
    per user however many conversions they have. A NULL ``by`` group forms its
    own row and is given 0 conversions. With ``unique_cohort`` (each cohort
    user on one row, as a key guarantees) converted rows are simply counted,
    which saves the extra shuffle of a distinct count.

    Returns ``by, total_signups, converted_users, conversion_rate_pct``.
    """
    cohort_user = cohort_user or user
    conv = conversions if converted is None else conversions.where(converted)
    converters = (conv.where(F.col(user).isNotNull())
                  .select(F.col(user).alias("__user")).distinct()
                  .withColumn("__hit", F.lit(True)))
    joined = cohort.join(converters, cohort[cohort_user] == converters["__user"], "left")
    counted = F.when(F.col(by).isNotNull() & F.col("__hit"), F.col(cohort_user))
    converted_users = F.count(counted) if unique_cohort else F.count_distinct(counted)
    out = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_signups"), converted_users.alias("converted_users"))
    return out.withColumn(
        "conversion_rate_pct",
        percent(F.col("converted_users"), F.col("total_signups")))


def tagged_ids(stages: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """The ids of every stage stacked as (``__stage``, ``__id``), NULL ids dropped."""
    parts = [df.select(F.lit(name).alias("__stage"), F.col(c).cast("bigint").alias("__id"))
             .where(F.col("__id").isNotNull()) for name, (df, c) in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_row(per_stage: DataFrame, names: Sequence[str], value: str, zero) -> DataFrame:
    """Turn (``__stage``, value) rows into one row with a column per stage."""
    return per_stage.agg(*[
        F.coalesce(F.max(F.when(F.col("__stage") == name, F.col(value))), F.lit(zero)).alias(name)
        for name in names])


def funnel(stages: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row of independent stage sizes, each the exact distinct ids of its table.

    The stages' ids are stacked with their stage name, counted distinct per
    stage in one aggregation (partial per partition, then per (stage, id)),
    and the few per-stage counts are turned into one row; no table is joined
    to another.
    """
    per_stage = tagged_ids(stages).groupBy("__stage").agg(
        F.count_distinct("__id").alias("__n"))
    return one_row(per_stage, list(stages), "__n", 0).select(
        *[F.col(n).cast("bigint").alias(n) for n in stages])


def revenue_per_item(items: DataFrame, sales: DataFrame, key: str, price: str,
                     discount: str, zero_if_unsold: bool) -> DataFrame:
    """Net revenue of each catalogue item: its price less the discount, per sale.

    Sales are first aggregated to one row per item (count and discount sum),
    then joined to the catalogue, so the join never carries individual sales.
    With ``zero_if_unsold`` an unsold item earns 0.00; otherwise it earns its
    list price, as an outer join over single sales would produce.
    """
    per_item = sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("__sold"),
        F.sum(F.coalesce(F.col(discount), F.lit(0))).alias("__discounts"))
    joined = items.join(per_item, key, "left")
    sold = F.col("__sold")
    earned = F.col(price) * sold - F.col("__discounts")
    unsold = F.lit(0) if zero_if_unsold else F.col(price)
    total = F.when(sold.isNull(), unsold).otherwise(earned)
    return joined.withColumn("total_revenue", total.cast("decimal(28,2)")).drop(
        "__sold", "__discounts")
