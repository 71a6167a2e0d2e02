"""Run one job from the command line.

    python -m siftwork list
    python -m siftwork run growth.paid_conversion_by_channel /data/raw --show 20
    spark-submit siftwork/__main__.py run sales.running_total /data/raw --out /data/out/rt

``run`` builds (or joins) the Spark session configured by the environment or by
spark-submit, runs ``<module>.<job>`` over the tables folder and either shows
rows or writes the result as Parquet to ``--out``. An existing ``--out`` is
left alone unless ``--replace`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys


def jobs() -> dict[str, object]:
    """Every job of the plans package, as ``module.function``."""
    import siftwork.plans as plans

    out = {}
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"siftwork.plans.{info.name}")
        for name, fn in vars(mod).items():
            if (inspect.isfunction(fn) and fn.__module__ == mod.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]):
                out[f"{info.name}.{name}"] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="siftwork")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="module.job, as printed by 'list'")
    run.add_argument("tables", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--replace", action="store_true", help="replace an existing --out")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:50s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"siftwork {args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
