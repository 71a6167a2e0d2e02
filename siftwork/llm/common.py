"""Helpers shared by the training-data operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.sources.storage import shared_root

#: Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Keys for :func:`cut_points` use the low 63 bits of a long, so they are never negative.
KEY_BITS = 63


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df`` from the shared checkpoint folder, so that a lost executor
    costs a read and not the work before it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns whose names an operator is about to produce."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def literal_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """A small table of values known to the driver. Its size is plain to the optimizer,
    which broadcasts it only below its own threshold."""
    values = F.from_json(F.lit(json.dumps(list(rows))), F.lit(f"array<struct<{schema}>>"))
    return spark.range(1).select(F.inline(values))


def hash_key(coarse: Column, fine: Column, coarse_bits: int = 40) -> Column:
    """A 63-bit key that orders rows by a hash of ``coarse``, then by one of ``fine``."""
    fine_bits = KEY_BITS - coarse_bits
    high = F.xxhash64(coarse).bitwiseAND(F.lit((1 << coarse_bits) - 1))
    low = F.xxhash64(fine).bitwiseAND(F.lit((1 << fine_bits) - 1))
    return F.shiftleft(high, fine_bits).bitwiseOR(low)


def cut_points(keyed: DataFrame, targets: dict[int, Sequence[float]], tolerance: float,
               bits: int = 10) -> dict[int, list[int]]:
    """Keys that split each group's weight at the given sums.

    ``keyed`` has ``group`` (int), ``key`` (63-bit, see :func:`hash_key`) and
    ``weight``. Every pass counts the exact weight between candidate keys and narrows
    only the gaps that still hold a target, until the weight below each chosen key is
    within ``tolerance`` of its target or the key is fully resolved. A pass returns at
    most ``2**bits`` sums for each open target, whatever the size of the table.
    """
    found: dict[tuple[int, int], int] = {}
    want = {(g, i): t for g, ts in targets.items() for i, t in enumerate(ts)}
    open_cells: dict[tuple[int, int], float] = {(g, 0): 0.0 for g in targets}
    at = {k: (k[0], 0) for k in want}
    shift = KEY_BITS
    while at:
        above, shift = shift, max(0, shift - bits)
        rows = keyed
        if above < KEY_BITS:
            cells = literal_table(keyed.sparkSession,
                                  ({"group": g, "cell": c} for g, c in set(at.values())),
                                  "group int, cell bigint")
            rows = keyed.withColumn("cell", F.shiftright("key", above)).join(
                cells, ["group", "cell"], "left_semi")
        sums = (rows.groupBy("group", F.shiftright("key", shift).alias("probe"))
                .agg(F.sum("weight").alias("weight")).collect())
        inside: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for r in sums:
            inside.setdefault((r["group"], r["probe"] >> (above - shift)), []).append(
                (r["probe"], float(r["weight"])))
        below_next: dict[tuple[int, int], float] = {}
        for k, cell in list(at.items()):
            below, best = open_cells[cell], None
            for probe, weight in sorted(inside.get(cell, [])):
                if want[k] <= below + weight:
                    best = (probe, below, weight)
                    break
                below += weight
            if best is None:
                found[k] = (cell[1] + 1) << above
                del at[k]
                continue
            probe, below, weight = best
            before, after = want[k] - below, below + weight - want[k]
            if min(before, after) <= tolerance or shift == 0:
                found[k] = (probe if before <= after else probe + 1) << shift
                del at[k]
            else:
                at[k] = (k[0], probe)
                below_next[at[k]] = below
        open_cells = below_next
    return {g: [found[g, i] for i in range(len(ts))] for g, ts in targets.items()}
