"""Matching rows across tables: semi, anti and outer matches, parent lookups.

The join algorithm is left to Spark: with adaptive execution a side that turns
out small at run time is broadcast, otherwise both sides shuffle on the key,
and skewed key partitions are split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(on: str | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    return list(on)


def _condition(left: DataFrame, right: DataFrame, on) -> Column:
    cond = None
    for lc, rc in _pairs(on):
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    return cond


def _key_set(right: DataFrame, on, where: Column | None) -> DataFrame:
    """The distinct keys of ``right``: a key held by a large share of its rows is
    reduced per partition before the shuffle, so the join never sees it more
    than once (adaptive execution cannot split that side of a semi or anti join)."""
    if where is not None:
        right = right.where(where)
    return right.select(*[rc for _, rc in _pairs(on)]).distinct()


def with_match(left: DataFrame, right: DataFrame, on, where: Column | None = None) -> DataFrame:
    """Rows of ``left`` with at least one row of ``right`` on the key (each once).

    An existence test, planned as a left semi join against the distinct keys:
    several matches never repeat a row, and NULL keys match nothing.
    """
    keys = _key_set(right, on, where)
    return left.join(keys, _condition(left, keys, on), "left_semi")


def without_match(left: DataFrame, right: DataFrame, on, where: Column | None = None) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` on the key, as a left anti join."""
    keys = _key_set(right, on, where)
    return left.join(keys, _condition(left, keys, on), "left_anti")


def outer_unmatched(left: DataFrame, right: DataFrame, on: str, probe: str,
                    keep: Sequence[str], right_cols: Sequence[str] = ()) -> DataFrame:
    """Left outer match keeping the left rows whose matches all lack ``probe``.

    This is the outer-join form of an anti join: a left row is kept when no
    right row shares its key, or when every right row that does has a NULL
    ``probe``. It equals ``without_match`` while ``probe`` is never NULL in
    ``right``. The right side is first reduced to one row per key, saying
    whether any of its rows has a ``probe`` value (partial aggregation, so a
    key held by many right rows costs one row per partition), and the left
    join then meets one row per key. ``right_cols`` are returned empty, with
    the right side's types.
    """
    seen = (right.where(F.col(on).isNotNull()).groupBy(F.col(on).alias("__key"))
            .agg(F.max(F.col(probe).isNotNull()).alias("__has")))
    joined = left.join(seen, left[on] == seen["__key"], "left")
    types = {f.name: f.dataType for f in right.schema.fields}
    return joined.where(~F.coalesce(F.col("__has"), F.lit(False))).select(
        *[left[c] for c in keep], *[F.lit(None).cast(types[c]).alias(c) for c in right_cols])


def with_parent(df: DataFrame, id_col: str, parent_col: str,
                take: Mapping[str, str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Attach columns of each row's parent row, found by ``parent_col == id_col``.

    ``take`` maps a column of the parent to the name it gets on the child.
    ``defaults`` fills a taken column where the parent is missing (NULL or
    dangling parent id) or its value is NULL.
    """
    defaults = dict(defaults or {})
    parent = df.select(F.col(id_col).alias("__pid"),
                       *[F.col(src).alias(dst) for src, dst in take.items()])
    joined = df.join(parent, df[parent_col] == parent["__pid"], "left")
    out_cols = [df[c] for c in df.columns]
    for dst in take.values():
        c = parent[dst]
        if dst in defaults:
            c = F.coalesce(c, F.lit(defaults[dst]))
        out_cols.append(c.alias(dst))
    return joined.select(*out_cols)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
                  ) -> DataFrame:
    """Join on equal keys, NULL matching NULL; keeps the left key columns only.

    The right side's keys are renamed first, so the two sides may derive from
    the same DataFrame.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for c in keys:
        e = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in keys])
