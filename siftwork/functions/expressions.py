"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and are pushed to the Parquet scan where the
predicate allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """A label with surrounding spaces removed and letters upper-cased.

    Status and type labels arrive as 'Completed', 'COMPLETED' or ' completed ';
    folding makes spellings with the same meaning compare equal.
    """
    return F.upper(F.trim(col(c)))


def label_is(c: str | Column, *values: str) -> Column:
    """True when the folded label equals one of ``values`` (compared folded)."""
    wanted = [v.strip().upper() for v in values]
    folded = fold(c)
    return folded == wanted[0] if len(wanted) == 1 else folded.isin(wanted)


def ts(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def day(value: str | dt.date) -> Column:
    """A DATE literal."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def in_period(c: str | Column, start: Column, end: Column) -> Column:
    """Half-open interval test ``start <= c < end`` on a bare column.

    Written on the stored column, the bounds reach the Parquet reader as
    pushed filters.
    """
    c = col(c)
    return (c >= start) & (c < end)


def in_year(c: str | Column, year: int) -> Column:
    """``year(c) = year`` rewritten as a range so that it can be pushed down."""
    return in_period(c, day(dt.date(year, 1, 1)), day(dt.date(year + 1, 1, 1)))


def in_day(c: str | Column, value: str | dt.date) -> Column:
    """The timestamp column falls on one calendar day, as a half-open range."""
    d = dt.date.fromisoformat(value) if isinstance(value, str) else value
    return in_period(c, ts(dt.datetime(d.year, d.month, d.day)),
                     ts(dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)))


def at_least(c: str | Column, bound: Decimal | str, factor: Decimal | str = "1",
             offset: Decimal | str = "0", scale: int = 2) -> Column:
    """``c * factor + offset >= bound`` solved for ``c`` in exact decimals.

    Moving the arithmetic off the column keeps the predicate a plain comparison
    that the scan can push down. The solved bound is rounded up to the column's
    scale, so the result equals the unsolved test for values of that scale.
    """
    factor, offset, bound = Decimal(factor), Decimal(offset), Decimal(bound)
    if factor <= 0:
        raise ValueError("factor must be positive")
    solved = (bound - offset) / factor
    step = Decimal(1).scaleb(-scale)
    solved = solved.quantize(step, rounding=ROUND_CEILING)
    return col(c) >= F.lit(solved)


def above(c: str | Column, bound: Decimal | str, scale: int = 2) -> Column:
    """``c > bound`` with an exact decimal literal."""
    step = Decimal(1).scaleb(-scale)
    return col(c) > F.lit(Decimal(bound).quantize(step, rounding=ROUND_FLOOR))


def tier(c: str | Column, thresholds: Sequence[tuple[Decimal | str, str]],
         default: str) -> Column:
    """Label by the first threshold that ``c`` reaches, in the given order.

    A NULL value reaches no threshold and gets ``default``.
    """
    c = col(c)
    out = None
    for bound, label in thresholds:
        cond = c >= F.lit(Decimal(bound))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default) if out is not None else F.lit(default)


def ratio_half_up(num: Column, den: Column, scale: int = 2,
                  precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` must be integers (counts, or money in cents). The
    quotient is formed with integer division on DECIMAL(38,0), so no double and
    no intermediate rounding is involved. NULL when ``den`` is 0 or NULL, and
    where the quotient has more digits than the result type holds, so that one
    extreme figure does not stop a report.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    unit = F.lit(Decimal(10) ** scale).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    # floor((2|n|u + |d|) / 2|d|) with exact integer division: subtracting the
    # remainder first makes the decimal quotient exact.
    a = (an * unit * F.lit(2) + ad).cast("decimal(38,0)")
    b = (ad * F.lit(2)).cast("decimal(38,0)")
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = (signed / unit).try_cast(f"decimal({precision},{scale})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal({precision},{scale})")
                  ).otherwise(out)


def cents(c: Column) -> Column:
    """A DECIMAL(_,2) money value as an exact integer number of cents."""
    return (c * F.lit(100)).cast("decimal(38,0)")


def percent(num: Column, den: Column, *, money: bool = False, default=None,
            scale: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` decimals, as DECIMAL(10,scale).

    ``money`` says both inputs are two-decimal amounts; otherwise they are counts.
    ``default`` is the result where the divisor is 0 or NULL. A figure too large for its
    column stays NULL.
    """
    n = cents(num) if money else num.cast("decimal(38,0)")
    d = cents(den) if money else den.cast("decimal(38,0)")
    out = ratio_half_up(n * F.lit(100), d, scale=scale)
    if default is not None:
        out = F.when(d.isNull() | (d == 0),
                     F.lit(Decimal(default)).cast(f"decimal(10,{scale})")).otherwise(out)
    return out


def mean_half_up(total: Column, count: Column, scale: int = 2,
                 precision: int = 18) -> Column:
    """Mean of two-decimal amounts from their exact sum and count, rounded half up."""
    return ratio_half_up(cents(total), count * F.lit(100), scale=scale,
                         precision=precision)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp column, as a DATE."""
    return F.trunc(F.to_date(col(c)), "month")


def normalize_contact(first: str | Column, last: str | Column,
                      email: str | Column) -> tuple[Column, Column]:
    """Upper-cased full name (NULL if either part is NULL) and lower-cased email.

    Spark's ``upper`` and ``lower`` use the JVM's full Unicode case mapping, so
    'ß' becomes 'SS'.
    """
    full = F.upper(F.concat(col(first), F.lit(" "), col(last)))
    return full, F.lower(col(email))
