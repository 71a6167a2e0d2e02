"""Comparison of a job's DataFrame with its DuckDB checking query."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import os
import pkgutil
from collections import Counter
from decimal import Decimal

import duckdb

import siftwork.plans


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            path = os.path.join(data_dir, f).replace("'", "''")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v == v.to_integral() else v.normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", Decimal(v).normalize())
    if isinstance(v, float):
        return ("num", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, con, sql: str) -> str | None:
    """None when the DataFrame and the query return the same rows, else a message."""
    got_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    want_rows = rel.fetchall()
    if [c.lower() for c in df.columns] != [c.lower() for c in want_cols]:
        return f"columns differ: {df.columns} vs {want_cols}"
    got, want = normalized(got_rows), normalized(want_rows)
    if got == want:
        return None
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return (f"{sum(got.values())} rows vs {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}")


def jobs_with_reference_sql():
    """(name, job, sql) for every job of the plans package that states its result in SQL."""
    out = []
    for info in pkgutil.iter_modules(siftwork.plans.__path__):
        mod = importlib.import_module(f"siftwork.plans.{info.name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                job = getattr(mod, name, None)
                if inspect.isfunction(job) and list(
                        inspect.signature(job).parameters)[:2] == ["spark", "base"]:
                    out.append((name, job, value))
    return sorted(out, key=lambda t: t[0])


def scan_output_rows(df) -> list[int]:
    """Rows produced by each Parquet scan of ``df`` after running it (from Spark's metrics)."""
    return [rows for step, rows in step_output_rows(df) if step == "FileSourceScanExec"]


def step_output_rows(df) -> list[tuple[str, int]]:
    """Each step of the plan of ``df`` that counts its rows, with their number after running it."""
    df.collect()
    out = []

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        rows = node.metrics().get("numOutputRows")
        if rows.isDefined():
            out.append((name, rows.get().value()))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return out
