"""Approximate nearest neighbours with learned partitions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.llm.common import literal_table, read, settled
from siftwork.llm.vectors import matrix, usable

#: Stored vectors, and queries, that one task compares.
ROW_BLOCK, QUERY_BLOCK = 20_000, 4_000


def neighbour_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """For each row, the ``degree`` other rows with the largest inner product."""
    near = np.empty((len(x), degree), np.int64)
    for at in range(0, len(x), 1024):
        scores = x[at:at + 1024] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at:at + 1024] = np.argpartition(-scores, degree - 1, axis=1)[:, :degree]
    return near


def balanced_partition(near: np.ndarray, parts: int, rng: np.random.Generator,
                       sweeps: int = 12) -> np.ndarray:
    """Divide the graph into parts of equal size (within 10 %) with few edges between them.

    Starts with parts grown breadth-first, then moves nodes to the part that most of
    their neighbours are in, best gains first, while there is room.
    """
    n = len(near)
    room = -(-11 * n // (10 * parts))
    part, queue, grown = np.full(n, -1), [], 0
    for start in rng.permutation(n):
        queue.append(start)
        while queue:
            node = queue.pop(0)
            if part[node] < 0:
                part[node] = grown * parts // n
                grown += 1
                queue.extend(near[node][part[near[node]] < 0])
    source = np.repeat(np.arange(n), near.shape[1])
    for _ in range(sweeps):
        pull = np.zeros((n, parts))
        np.add.at(pull, (source, part[near.ravel()]), 1)
        np.add.at(pull, (near.ravel(), part[source]), 1)
        best = pull.argmax(axis=1)
        gain = pull[np.arange(n), best] - pull[np.arange(n), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that gives each part's probability for a vector."""

    def __init__(self, x: np.ndarray, target: np.ndarray, rng: np.random.Generator,
                 hidden: int = 128, epochs: int = 30, rate: float = 3e-3):
        shapes = [(x.shape[1], hidden), (hidden,), (hidden, target.shape[1]), (target.shape[1],)]
        self.weights = [rng.standard_normal(s) / math.sqrt(s[0]) if len(s) > 1 else np.zeros(s)
                        for s in shapes]
        mean, square, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                w1, b1, w2, b2 = self.weights
                h = np.maximum(x[at] @ w1 + b1, 0)
                off = (self._softmax(h @ w2 + b2) - target[at]) / len(at)
                back = off @ w2.T * (h > 0)
                step += 1
                for i, g in enumerate((x[at].T @ back, back.sum(0), h.T @ off, off.sum(0))):
                    mean[i] = 0.9 * mean[i] + 0.1 * g
                    square[i] = 0.999 * square[i] + 0.001 * g * g
                    self.weights[i] = self.weights[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return self._softmax(np.maximum(x @ w1 + b1, 0) @ w2 + b2)


def train(x: np.ndarray, parts: int, recall: float, seed: int = 3) -> tuple[Router, int]:
    """Fit the partition and its router on a sample, and find how many parts to search.

    A tenth of the sample is held out. The number of parts is the smallest for which
    held-out vectors find the share ``recall`` of their ten nearest in the rest.
    """
    rng = np.random.default_rng(seed)
    x = x[rng.permutation(len(x))]
    held, x = x[: len(x) // 10], x[len(x) // 10:]
    if len(x) < 20 * parts or not len(held):
        parts = 1
    near = neighbour_graph(x, min(10, len(x) - 1)) if parts > 1 else np.zeros((len(x), 0), int)
    part = balanced_partition(near, parts, rng) if parts > 1 else np.zeros(len(x), int)
    target = np.eye(parts)[part]
    if parts > 1:  # neighbours' parts count too, as a query should find them
        target = 0.5 * target + 0.5 * np.eye(parts)[part[near]].mean(axis=1)
    router = Router(x, target, rng)
    if parts == 1:
        return router, 1
    home = router(x).argmax(axis=1)
    order = np.argsort(-router(held), axis=1)
    nearest = np.argsort(-(held @ x.T), axis=1)[:, :10]
    rank = np.argsort(order, axis=1)  # of each part, for each query
    ranks = np.take_along_axis(rank, home[nearest], axis=1)
    found = [(ranks < m).mean() for m in range(1, parts + 1)]
    return router, 1 + int(np.argmax(np.array(found) >= recall))


def _route(router: Router, probes: int):
    def run(batches):
        for batch in batches:
            p = router(matrix(batch["embedding"]))
            query = np.asarray(batch["query"].to_numpy(zero_copy_only=False), bool)
            order = np.argsort(-p, axis=1)
            count = np.where(query, probes, 1)
            chosen = order[np.arange(p.shape[1]) < count[:, None]]
            at = np.repeat(np.arange(len(p)), count)
            routed = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*routed.columns, pa.array(chosen.astype(np.int32))],
                                             [*routed.schema.names, "part"])
    return run


def _best(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int):
    """Each query's ``k`` nearest rows and their scores; ``ids`` are in order."""
    for at in range(0, len(q) if len(ids) else 0, 256):
        scores = q[at:at + 256] @ x.T
        scores[q_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        last = min(k, len(ids)) - 1
        least = -np.partition(-scores, last, axis=1)[:, last]
        for i, row in enumerate(scores):
            # equal vectors can differ in the last bits of a matrix product
            near = np.flatnonzero((row >= least[i] - 1e-9) & (row > -np.inf))
            exact = (x[near] * q[at + i]).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            yield q_ids[at + i], ids[near[best]], exact[best]


def _rerank(k: int):
    """Compares queries with the vectors of their parts, and keeps ``k`` for each query of a cell."""
    def run(cell: pa.Table) -> pa.Table:
        asks, part = cell["query"].to_numpy(), cell["part"].to_numpy()
        ids, x = cell["vec_id"].to_numpy(), matrix(cell["embedding"])
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for p in np.unique(part):
            rows, queries = np.flatnonzero((part == p) & ~asks), np.flatnonzero((part == p) & asks)
            rows = rows[np.argsort(ids[rows])]
            for query, near, scores in _best(ids[queries], x[queries], ids[rows], x[rows], k):
                found.setdefault(int(query), []).append((near, scores))
        out = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        for query, lists in found.items():
            near, scores = (np.concatenate(c) for c in zip(*lists))
            best = np.lexsort((near, -scores))[:k]
            for column, values in zip(out, (np.full(len(best), query), near[best], scores[best])):
                column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))
    return run


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97,
            train_rows: int = 8_000) -> DataFrame:
    """The ``k`` stored vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on it that picks
    the queries. Every vector is also stored. A sample of at most about ``train_rows``
    vectors is linked to its neighbours, the graph is divided into balanced parts, and a small
    classifier learns the parts. It sends each vector to its most probable part and each
    query to as many parts as the ``recall`` asked for takes on held-out vectors. There all
    vectors are compared exactly. Large parts are searched in blocks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (double precision),
    nearest first, ties to the smaller id; a query never finds its own id. Vectors that are
    null, zero or not finite, or of another length than most, and rows without an id, take
    no part. Repeated rows count once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", is_query.alias("query")).where(
        usable("embedding") & F.col("vec_id").isNotNull()).distinct()
    sizes = rows.groupBy(F.size("embedding").alias("dim")).count().orderBy(
        F.desc("count"), "dim").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == sizes["dim"])
    every = max(1, math.ceil(sizes["count"] / train_rows))
    sample = matrix(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0)
                    .select("embedding").toArrow()["embedding"])
    parts = int(min(64, max(1, sizes["count"] // 1000)))
    router, probes = train(sample, parts, recall)

    stored = rows.withColumn("query", F.lit(False))
    kind = rows.schema["embedding"].dataType.simpleString()
    routed = settled(stored.union(rows.where("query")).mapInArrow(
        _route(router, probes), f"vec_id bigint, embedding {kind}, query boolean, part int"))
    counts = routed.groupBy("part").agg(
        F.count_if(~F.col("query")).alias("stored"), F.count_if("query").alias("asked")).collect()
    plan, filled = [], 0
    for c in sorted(counts, key=lambda c: c["part"]):  # small parts share a task
        plan.append({"part": c["part"], "shelf": filled // ROW_BLOCK,
                     "rows": math.ceil(c["stored"] / ROW_BLOCK) or 1,
                     "asks": math.ceil(c["asked"] / QUERY_BLOCK) or 1})
        filled += c["stored"]
    blocks = literal_table(spark, plan, "part int, shelf int, rows int, asks int")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every_block = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cells = (routed.join(blocks, "part")
             .withColumn("row_block", F.explode(
                 F.when(F.col("query"), every_block("rows")).otherwise(F.array(own("rows")))))
             .withColumn("query_block", F.explode(
                 F.when(F.col("query"), F.array(own("asks"))).otherwise(every_block("asks")))))
    found = cells.select("shelf", "row_block", "query_block", "part", "vec_id", "embedding",
                         "query").groupBy("shelf", "row_block", "query_block").applyInArrow(
        _rerank(k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is divisible by 20."""
    return nearest(read(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
