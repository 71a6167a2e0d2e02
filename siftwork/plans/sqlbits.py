"""Fragments of DuckDB SQL shared by the ``*_SQL`` checking queries of the jobs.

The checking queries state each job's result independently of the Spark code.
Rounding is written with integer arithmetic so that ties round half away from
zero exactly as the jobs do.
"""

from __future__ import annotations


def fold(c: str) -> str:
    return f"upper(trim({c}))"


def pct(n: str, d: str, scale: int = 2) -> str:
    """100 * n / d rounded half up to ``scale`` decimals, NULL if d is 0 or NULL or the
    figure is too large for DECIMAL(10,scale).

    ``n`` and ``d`` are integers (counts, or money already in cents).
    """
    u = 10 ** scale
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"((200 * {u} * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    return (f"CASE WHEN {dd} IS NULL OR {dd} = 0 THEN NULL "
            f"ELSE TRY_CAST(CAST(sign({nn}) * sign({dd}) * {q} AS DECIMAL(38,0)) / {u} "
            f"AS DECIMAL(10,{scale})) END")


def cents(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


def mean(total: str, count: str, scale: int = 2) -> str:
    """total / count of two-decimal amounts, rounded half up, as DECIMAL(18,scale)."""
    u = 10 ** scale
    nn, dd = cents(total), f"CAST(({count}) AS HUGEINT) * 100"
    q = f"((2 * {u} * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    return (f"CASE WHEN ({count}) IS NULL OR ({count}) = 0 THEN NULL "
            f"ELSE CAST(CAST(sign({nn}) * {q} AS DECIMAL(38,0)) / {u} AS DECIMAL(18,{scale})) END")
