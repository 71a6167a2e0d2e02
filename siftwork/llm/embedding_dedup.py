"""Near-duplicate embeddings by random-hyperplane hashing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.common import read, settled
from siftwork.operators.components import components
from siftwork.llm.vectors import matrix, usable

#: Vectors of one bucket that a task compares with another such block.
BLOCK = 2000


def plan_tables(vectors: int, groups: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits per table and number of tables, so that buckets of unrelated vectors stay at some
    hundreds and a pair right at the threshold is missed with probability ``miss``."""
    bits = min(24, max(6, round(math.log2(max(1, vectors / max(1, groups) / 100)))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


def _sign_codes(bits: int, tables: int, seed: int):
    def run(batches):
        for batch in batches:
            codes = np.empty((batch.num_rows, tables), np.int64)
            lengths = np.asarray(batch["embedding"].value_lengths())
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                planes = np.random.default_rng([seed, int(dim)]).standard_normal((dim, tables * bits))
                signs = matrix(batch["embedding"].take(pa.array(at))) @ planes > 0
                codes[at] = signs.reshape(len(at), tables, bits) @ (1 << np.arange(bits))
            offsets = np.arange(0, codes.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, codes.ravel())],
                [*batch.schema.names, "codes"])
    return run


def _compare(threshold: float):
    """Links within a block, or between two blocks, of one bucket of one table."""
    def run(rows: pa.Table) -> pa.Table:
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        table, side = rows["table"][0].as_py(), rows["block"].to_numpy()
        codes, x = matrix(rows["codes"]), matrix(rows["embedding"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= threshold
        np.fill_diagonal(near, False)
        if rows["left"][0].as_py() != rows["right"][0].as_py():
            near &= side[:, None] != side[None, :]
        labels = ids.copy()
        while True:  # the smallest id that links lead to
            low = np.minimum(labels, np.where(near, labels[None, :], labels.max(initial=0))
                             .min(axis=1, initial=np.iinfo(np.int64).max))
            if (low == labels).all():
                break
            labels = low
        for earlier in range(table):  # a pair counts in the first table that finds it
            near &= codes[:, None, earlier] != codes[None, :, earlier]
        links = near @ copies
        keep = (links > 0) | (labels != ids)
        return pa.table({"a": ids[keep], "b": labels[keep], "links": links[keep].astype(np.int64)})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, miss: float = 1e-4,
                           seed: int = 7) -> DataFrame:
    """Group vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Exact copies are merged first.
    Each remaining vector is hashed by the signs of random projections in several tables,
    vectors that share a bucket are compared exactly in double precision, and links are
    closed to components. A large bucket is compared block by block in separate tasks.

    Returns one row per ``vec_id``: ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (it is that id).
    Vectors that are null, zero or not finite, have no label, or differ in length link with
    nothing. Repeated rows count once. An id with several vectors has the links of them
    all. Rows without an id are one row that is kept. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label").distinct()
    distinct = settled(
        rows.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    count, groups = distinct.agg(F.count("*"), F.count_distinct("label")).first()
    bits, tables = plan_tables(count, groups, threshold, miss)

    coded = distinct.mapInArrow(
        _sign_codes(bits, tables, seed),
        "label int, embedding array<float>, rep bigint, copies bigint, codes array<bigint>"
        .replace("label int", f"label {distinct.schema['label'].dataType.simpleString()}")
        .replace("array<float>", distinct.schema["embedding"].dataType.simpleString()))
    bucket = ["label", "dim", "table", "code"]
    hashed = settled(coded.withColumn("dim", F.size("embedding")))
    spread = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    sizes = (spread.groupBy(*bucket).count().where("count > 1")
             .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    block = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    cells = (spread.join(sizes, bucket).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "other"))
             .withColumn("right", F.greatest("block", "other")).drop("other", "blocks"))
    found = settled(cells.groupBy(*bucket, "left", "right").applyInArrow(
        _compare(threshold), "a bigint, b bigint, links bigint"))

    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    members = (rows.join(distinct, ["label", "embedding"])
               .join(links, "rep", "left")
               .select("vec_id", "rep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                       .alias("links")))
    members = settled(members)
    joined = components(found.select("a", "b").union(
        members.select(F.col("vec_id").alias("a"), F.col("rep").alias("b"))))
    return (rows.select("vec_id").distinct()
            .join(members.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
            .join(joined.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate vectors over all ``embeddings``."""
    return near_duplicate_vectors(read(spark, base, "embeddings"))
