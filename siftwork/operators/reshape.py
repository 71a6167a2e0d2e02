"""Wide and long forms: conditional-sum pivots, unpivots and stacked lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, by: Sequence[str | Column], category: Column, value: str,
              columns: Mapping[str, str], require: str | None = None,
              result_type: str = "decimal(28,2)", zero=0) -> DataFrame:
    """One row per group with one summed column per listed category.

    ``columns`` maps a category value to its output column. The sums are
    conditional sums in a single aggregation, so the pivot is one pass and one
    shuffle; NULL amounts and empty cells give ``zero``. Rows of other
    categories still form their group but add nothing. With ``require`` a group
    is kept only if it has at least one row of that category, counted by rows.
    """
    aggs = [
        F.coalesce(F.sum(F.when(category == F.lit(cat), F.col(value))),
                   F.lit(zero)).cast(result_type).alias(name)
        for cat, name in columns.items()
    ]
    if require is not None:
        aggs.append(F.count(F.when(category == F.lit(require), F.lit(1))).alias("__req"))
    out = df.groupBy(*by).agg(*aggs)
    if require is not None:
        out = out.where(F.col("__req") >= 1).drop("__req")
    return out


def to_long(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str],
            name_col: str, value_col: str) -> DataFrame:
    """Turn the listed columns into (label, value) rows, dropping NULL values.

    ``columns`` maps a source column to its label. The whole reshape is one
    ``Expand`` over one scan.
    """
    long = df.unpivot(list(ids), list(columns), name_col, value_col)
    labels = F.create_map(*[x for src, lab in columns.items() for x in (F.lit(src), F.lit(lab))])
    return (long.where(F.col(value_col).isNotNull())
            .withColumn(name_col, labels[F.col(name_col)]))


def stack_tables(frames: Mapping[str, DataFrame] | Sequence[DataFrame], tag_col: str | None = None,
                 distinct: bool = False) -> DataFrame:
    """Stack frames with the same columns by name.

    With ``tag_col`` each row carries the key of the frame it came from. With
    ``distinct`` repeated rows are dropped (NULLs compare equal).
    """
    if isinstance(frames, Mapping):
        parts = [f.withColumn(tag_col, F.lit(tag)) if tag_col else f for tag, f in frames.items()]
    else:
        parts = list(frames)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if distinct else out
