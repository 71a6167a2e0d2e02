"""Temperature mixing of sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.common import (WORD, cut_points, hash_key, literal_table, read, settled,
                                 without)


def exponent(tokens: list[int], repeat_limit: float | None = None,
             entropy: float | None = None) -> float:
    """The exponent for source shares, from 1 (as they are) to 0 (all equal).

    Bisects for the smallest exponent under which no source is repeated more than
    ``repeat_limit`` times as often as the least repeated one, or for the largest one
    whose weights reach ``entropy`` (in nats; out of reach: 0).
    """
    shares = [t / sum(tokens) for t in tokens]
    most, least = max(shares), min(shares)

    def flat_enough(a: float) -> bool:
        if entropy is None:
            return (most / least) ** (1 - a) >= repeat_limit
        powers = [s ** a for s in shares]
        return -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers) >= entropy

    low, high = 0.0, 1.0
    if flat_enough(high):
        return high
    if not flat_enough(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, repeat_limit: float | None = 1.5, entropy: float | None = None,
                seed: int = 0, tolerance: float = 1e-4) -> DataFrame:
    """Repeat documents so that each source gets its tempered share of the tokens.

    A source's weight is its share of all tokens raised to one exponent (see
    :func:`exponent`) and normalised. The budget is the smallest under which every
    document appears at least once: the largest source is passed once, and smaller
    ones in proportion to their weight. A source's budget is spent in blocks. Each full
    block is a permutation of all its documents, and the last one the start of a
    permutation, cut where the tokens reach the budget (to ``tolerance`` of the source).

    Returns the columns of ``docs`` with ``n_tokens`` (words), ``weight`` (of the source),
    ``block`` (from 0) and ``block_order``, a random number that orders the documents of
    a block. Input columns of those names are replaced. Null sources form one source.
    Texts without words, null texts included, weigh nothing and appear in every full
    block. Repeated rows are mixed as separate documents. One row per source passes
    through the session's own process; documents never do.
    """
    spark = docs.sparkSession
    made = ["n_tokens", "weight", "block", "block_order"]
    docs = without(docs, *made, "__key", "__plan_source", "__passes", "__cut")
    rows = docs.select("*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("long").alias("n_tokens"),
                       hash_key(F.struct("doc_id", F.lit(seed)), F.col("text")).alias("__key"))
    slim = settled(rows.select("source", F.col("__key").alias("key"),
                               F.col("n_tokens").alias("weight")))
    sources = [r for r in slim.groupBy("source").agg(F.sum("weight").alias("tokens")).collect()]
    filled = [r["tokens"] for r in sources if r["tokens"]]
    power = exponent(filled, repeat_limit, entropy) if filled else 1.0
    scale = sum((t / sum(filled)) ** power for t in filled)
    plan = []
    for i, r in enumerate(sources):
        share = r["tokens"] / sum(filled) if filled else 0.0
        passes = (max(filled) / r["tokens"]) ** (1 - power) if r["tokens"] else 1.0
        plan.append({"group": i, "source": r["source"], "tokens": r["tokens"],
                     "weight": share ** power / scale if share else 0.0,
                     "passes": math.floor(passes + 1e-9), "rest": max(0.0, passes % 1)})
    numbered = literal_table(spark, ({"group": p["group"], "name": p["source"]} for p in plan),
                             "group int, name string")
    keyed = slim.join(numbered, slim["source"].eqNullSafe(numbered["name"])).select(
        "group", "key", "weight")
    part = {p["group"]: [p["rest"] * p["tokens"]] for p in plan if 1e-9 < p["rest"] < 1 - 1e-9}
    wanted = keyed.where(F.col("group").isin(list(part))) if part else keyed
    cuts = cut_points(wanted, part, tolerance * min(filled), bits=8) if part else {}
    table = literal_table(
        spark, ({"__plan_source": p["source"], "weight": p["weight"], "__passes": p["passes"],
                 "__cut": cuts.get(p["group"], [0])[0]} for p in plan),
        "__plan_source string, weight double, __passes int, __cut bigint")
    copies = F.col("__passes") + (F.col("__key") < F.col("__cut")).cast("int")
    return (rows.join(table, rows["source"].eqNullSafe(table["__plan_source"]))
            .withColumn("block", F.explode(F.sequence(F.lit(0), copies - 1)))
            # the last block starts with the smallest keys; full ones are permuted anew
            .withColumn("block_order", F.when(F.col("block") == F.col("__passes"), F.col("__key"))
                        .otherwise(hash_key(F.struct("__key", "block"), F.col("doc_id"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns], *made))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The mixture over all ``documents``: which documents appear, in which block and order."""
    return mix_sources(read(spark, base, "documents")).select(
        "doc_id", "source", "n_tokens", "weight", "block", "block_order")
