"""Ordered computations: running totals, previous-row growth, gaps, runs, sessions.

A window with no partition key (a running total over the whole table, the
gaps of one global number sequence) would send every row to one task. These
operators split the order into buckets whose number never decreases along the
sort order, run the window inside each bucket, reduce every bucket to one row
(its sum, its first and last value, its number of starts) and run a second
window over that small bucket table to carry totals across bucket boundaries.
The same split serves groups that hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.operators.joins import join_on_keys

_UNB = Window.unboundedPreceding


def _bucketed_rows_sum(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str],
                       bucket: Column, out: str) -> DataFrame:
    """Running sum row by row in ``order_by`` order (ascending, a total order)."""
    x = df.withColumn("__b", bucket)
    keys = [*by, "__b"]
    w_local = (Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order_by])
               .rowsBetween(_UNB, Window.currentRow))
    x = x.withColumn("__local", F.sum(value).over(w_local))
    totals = x.groupBy(*keys).agg(F.sum(value).alias("__bsum"))
    w_b = Window.partitionBy(*by).orderBy("__b").rowsBetween(_UNB, -1)
    offsets = totals.select(*keys, F.sum("__bsum").over(w_b).alias("__off"))
    joined = join_on_keys(x, offsets, keys)
    total = F.when(F.col("__local").isNull() & F.col("__off").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__off"), F.lit(0)))
    return joined.withColumn(out, total).drop("__b", "__local", "__off")


def running_sum(df: DataFrame, value: str, order_by: Sequence[str], out: str,
                by: Sequence[str] = (), frame: str = "range",
                bucket: Column | None = None, result_type: str = "decimal(28,2)") -> DataFrame:
    """Running total of ``value`` in ascending ``order_by`` order, per ``by`` group.

    ``frame='range'``: rows equal on every ``order_by`` column share one total,
    the SQL default frame. The values are first added up per distinct sort key,
    the running sum runs over that much smaller table, and the totals are
    joined back to the rows. ``frame='rows'``: each row adds to the total in
    turn; ``order_by`` should then be a total order.

    ``bucket`` must never decrease along ``order_by`` (for a date order, its
    month); the default puts each group in one bucket. NULL values add nothing
    and the total stays NULL until the first non-NULL value.
    """
    bucket = bucket if bucket is not None else F.lit(0)
    if frame == "rows":
        res = _bucketed_rows_sum(df, value, order_by, by, bucket, out)
        return res.withColumn(out, F.col(out).cast(result_type))
    if frame != "range":
        raise ValueError("frame must be 'range' or 'rows'")
    keys = [*by, *order_by]
    per_key = df.groupBy(*keys).agg(F.sum(value).alias("__kv"))
    per_key = per_key.withColumn("__kb", bucket)
    summed = _bucketed_rows_sum(per_key, "__kv", order_by, by, F.col("__kb"), out).drop(
        "__kv", "__kb")
    joined = join_on_keys(df, summed, keys)
    return joined.withColumn(out, F.col(out).cast(result_type))


def previous_row_growth(df: DataFrame, value: str, order_by: str, by: Sequence[str] = (),
                        prev_col: str = "prev_value", pct_col: str = "growth_pct") -> DataFrame:
    """Previous row's ``value`` in the series and the growth against it, in percent.

    The previous row is the previous row of the series, not the previous
    calendar period. Growth is rounded half up to two decimals. It is 0.00 when
    the previous value is NULL or 0, and NULL when it is too large for its column. Meant for series that are already
    aggregated (one row per period), which are small.
    """
    from siftwork.functions.expressions import percent

    w = Window.partitionBy(*by).orderBy(order_by)
    out = df.withColumn(prev_col, F.lag(value, 1).over(w))
    growth = percent(F.col(value) - F.col(prev_col), F.col(prev_col), money=True, default=0)
    return out.withColumn(pct_col, growth)


def sequence_gaps(df: DataFrame, c: str, width: int = 1 << 20, row_id: str | None = None,
                  n_col: str = "n", next_col: str = "next_n") -> DataFrame:
    """Positions where the next number of the sorted sequence is not this one plus 1.

    NULLs are ignored and repeats kept: a number held by k rows reports
    ``(n, n)`` k - 1 times, a skip reports ``(n, m)``, and the last number
    reports nothing.

    The numbers are first counted per distinct value (partial aggregation, so
    a number repeated on a large share of the rows costs one row per input
    partition). Skips come from the distinct values, bucketed by
    ``floor(n / width)``: the successor of a bucket's last value is the first
    value of the next non-empty bucket. Repeats come from the rows themselves:
    every row except the one with the smallest ``row_id`` of its number yields
    ``(n, n)``, found by joining the rows to the per-number minimum, so no
    window ever holds the copies of one number. Without ``row_id`` a
    generated id is used.
    """
    rows = df.where(F.col(c).isNotNull())
    rid = F.col(row_id) if row_id else F.monotonically_increasing_id()
    rows = rows.select(F.col(c).alias("__n"), rid.alias("__id"))
    per = rows.groupBy("__n").agg(F.min("__id").alias("__first_id"))
    d = per.select("__n").withColumn("__b", F.floor(F.col("__n") / F.lit(width)))
    w = Window.partitionBy("__b").orderBy("__n")
    d = d.withColumn("__next", F.lead("__n", 1).over(w))
    firsts = d.groupBy("__b").agg(F.min("__n").alias("__first"))
    firsts = firsts.select(
        "__b", F.lead("__first", 1).over(Window.orderBy("__b")).alias("__next_first"))
    d = d.join(firsts, "__b", "inner")
    nxt = F.coalesce(F.col("__next"), F.col("__next_first"))
    skips = (d.select(F.col("__n").alias(n_col), nxt.alias(next_col))
             .where(F.col(next_col).isNotNull() & (F.col(next_col) != F.col(n_col) + 1)))
    repeats = (rows.join(per, "__n", "inner").where(F.col("__id") != F.col("__first_id"))
               .select(F.col("__n").alias(n_col), F.col("__n").alias(next_col)))
    return skips.unionByName(repeats)


def sequence_islands(df: DataFrame, c: str, width: int = 1 << 20) -> DataFrame:
    """Maximal runs of consecutive integers among the distinct values of ``c``.

    Returns ``island_start, island_end, island_length``. Runs are found inside
    each bucket ``floor(n / width)`` as groups of ``n - row_number()``; runs
    touching a bucket edge (at most two per bucket) are then merged across
    edges by a window over that small table.
    """
    x = df.where(F.col(c).isNotNull()).select(F.col(c).alias("__n")).distinct()
    x = x.withColumn("__b", F.floor(F.col("__n") / F.lit(width)))
    w = Window.partitionBy("__b").orderBy("__n")
    x = x.withColumn("__k", F.col("__n") - F.row_number().over(w))
    local = x.groupBy("__b", "__k").agg(F.min("__n").alias("s"), F.max("__n").alias("e"))
    lo = F.col("__b") * F.lit(width)
    edge = (F.col("s") == lo) | (F.col("e") == lo + F.lit(width - 1))
    inner = local.where(~edge).select("s", "e")
    border = local.where(edge).select("s", "e")
    wb = Window.orderBy("s")
    border = border.withColumn(
        "__new", F.when(F.lag("e", 1).over(wb) + 1 == F.col("s"), 0).otherwise(1))
    border = border.withColumn(
        "__g", F.sum("__new").over(wb.rowsBetween(_UNB, Window.currentRow)))
    merged = border.groupBy("__g").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("__g")
    runs = inner.unionByName(merged)
    return runs.select(
        F.col("s").alias("island_start"), F.col("e").alias("island_end"),
        (F.col("e") - F.col("s") + 1).alias("island_length"))


def date_runs(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Maximal runs of consecutive calendar days per group.

    Dates are made distinct per group first, so a group's window holds at most
    one row per calendar day. Returns ``by``, ``run_start``, ``run_end``,
    ``run_days``.
    """
    d = df.select(*by, date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy(date_col)
    d = d.withColumn("__k", F.date_sub(F.col(date_col), F.row_number().over(w)))
    runs = d.groupBy(*by, "__k").agg(F.min(date_col).alias("run_start"),
                                     F.max(date_col).alias("run_end"))
    return runs.select(*by, "run_start", "run_end",
                       (F.datediff("run_end", "run_start") + 1).cast("bigint").alias("run_days"))


def session_totals(df: DataFrame, user: str, ts_col: str, gap_seconds: int,
                   totals: dict[str, Column], bucket: Column | None = None) -> DataFrame:
    """Sessions per user: ``session_start``, ``session_end`` and the counts in ``totals``.

    A session ends where a user is silent for more than ``gap_seconds``. Rows are
    first reduced to sessions within a user's day (or ``bucket``, which must not
    decrease with time). Those are few however many rows a user has, and are then
    joined across bucket edges. ``totals`` are aggregates that can be summed.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")

    def numbered(rows: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        w = Window.partitionBy(*by).orderBy(start, end)
        reached = F.max(end).over(w.rowsBetween(_UNB, -1))
        begins = F.when(F.col(start) <= reached + gap, 0).otherwise(1)
        return rows.withColumn("__begins", begins).withColumn(
            "__no", F.sum("__begins").over(w.rowsBetween(_UNB, 0)))

    days = df.withColumn("__b", bucket if bucket is not None else F.to_date(F.col(ts_col)))
    local = numbered(days, [user, "__b"], ts_col, ts_col).groupBy(user, "__b", "__no").agg(
        F.min(ts_col).alias("session_start"), F.max(ts_col).alias("session_end"),
        *[c.alias(name) for name, c in totals.items()]).drop("__b", "__no")
    return numbered(local, [user], "session_start", "session_end").groupBy(user, "__no").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in totals]).drop("__no")
