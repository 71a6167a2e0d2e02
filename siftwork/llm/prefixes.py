"""A trie of conversations: one node for every distinct opening of one or more of them.

Totals over subtrees are passed from the deepest nodes up. Conversations are dealt into shards, each with
the nodes on its conversations' paths. Spark sorts a shard's nodes by decreasing depth, and a
queue carries what each node owes to its parent. Nodes near the root lie in many shards,
so the shards' totals are added up at the end. No shard grows with the popularity of an opening.
"""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.llm.common import settled

#: Totals that a task keeps in memory for parents before it spills them.
QUEUE_ROWS = 200_000
#: Ids that differ only in so many low bits are written together before they are hashed.
ID_BITS = 12


class SpillingQueue:
    """A priority queue that sorts its rows into Spark's scratch space when they exceed ``most``."""

    def __init__(self, most: int = QUEUE_ROWS):
        self.most, self.rows, self.runs = most, [], []

    def push(self, row: tuple) -> None:
        heapq.heappush(self.rows, row)
        if len(self.rows) > self.most:
            scratch = (os.environ.get("SPARK_LOCAL_DIRS") or "").split(",")[0] or None
            spill = tempfile.TemporaryFile(dir=scratch)
            for r in sorted(self.rows):
                pickle.dump(r, spill)
            spill.seek(0)
            self.rows = []
            self._next(spill)

    def _next(self, spill) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(spill), id(spill), spill))
        except EOFError:
            spill.close()

    def pop_upto(self, key: tuple) -> Iterator[tuple]:
        """Take all rows that begin with ``key`` or less."""
        while True:
            memory = self.rows[0] if self.rows else None
            disk = self.runs[0][0] if self.runs else None
            row = disk if memory is None or (disk is not None and disk < memory) else memory
            if row is None or row[:len(key)] > key:
                return
            if row is disk:
                self._next(heapq.heappop(self.runs)[2])
            else:
                heapq.heappop(self.rows)
            yield row


_TOTALS = "depth int, node string, n_children long, n_leaves long, saved_tokens long"


def _pass_up(most: int):
    """Totals of each node in a shard. Rows come by decreasing depth, then node."""
    def run(batches):
        queue, done = SpillingQueue(most), []

        def finish(node):
            depth, name, parent, own, leaves, saved = node
            children = 0
            for _, _, c, n, s in queue.pop_upto((-depth, name)):
                children, leaves, saved = children + c, leaves + n, saved + s
            done.append((depth, name, children, leaves, saved))
            if depth:
                queue.push((1 - depth, parent, own, leaves, saved))

        def table():
            columns = zip(*done) if done else [[]] * 5
            types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["depth", "node", "n_children", "n_leaves", "saved_tokens"])

        node = None
        for batch in batches:
            for depth, name, parent, own, leaf, saved in zip(*[c.to_pylist() for c in batch.columns]):
                if node is not None and node[:2] == [depth, name]:  # on another conversation's path too
                    node[3:] = node[3] + own, node[4] + leaf, node[5] + saved
                    continue
                if node is not None:
                    finish(node)
                node = [depth, name, parent, own, leaf, saved]
            yield table()
            done.clear()
        if node is not None:
            finish(node)
        yield table()
    return run


def _digests(batches):
    """SHA-256 of each node's ids. Rows come by node, then by range of ids."""
    node, hashed = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, hashed.hexdigest()))
                node, hashed = name, sha256(ids.encode())
            else:
                hashed.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)],
                                         ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([hashed.hexdigest()])],
                                         ["node", "ends_sha256"])


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation's nodes, from the root on: a 128-bit name of the turns so far, that of the
    parent, the bytes of the last text, and whether the conversation ends there."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = said.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("text", "depth", "role").alias("b"))
    roots = ids.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("bytes"),
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    sofar = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def name(column: str) -> Column:
        return F.lpad(F.hex(F.bit_xor(column).over(sofar)), 16, "0")

    return said.unionByName(roots).select(
        "conv_id", "depth", "bytes", F.concat(name("a"), name("b")).alias("node"),
        F.lead("depth").over(path).isNull().alias("ends")).withColumn("parent", F.lag("node").over(path))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, queue_rows: int = QUEUE_ROWS
                ) -> DataFrame:
    """One row per distinct sequence of first turns, with totals over all that begin with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations listed in ``conversations``
    (``conv_id``) count even if they have no turns. A node of depth d stands for d turns; the root has none.
    Returns ``conv_id`` (the smallest member, that is, conversation that begins so), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, itself included), ``saved_tokens`` (bytes of text
    that need not be encoded again: for each node of the subtree, its last text once per further
    member) and ``ends_sha256`` (of the comma-joined ids of members that end here, ascending).
    ``conv_id`` and ``depth`` identify a node.

    Turns are ordered by number (null first), then role and text, and repeated rows are turns of their
    own. Null roles and texts are empty. Rows without a ``conv_id`` belong to no conversation and are left
    out. Without any conversation there is no node. Other columns are ignored.
    """
    ids = turns.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    paths = settled(_paths(turns, ids))
    nodes = settled(paths.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("parent").alias("parent"),
        ((F.count("*") - 1) * F.max("bytes")).alias("saved"), F.every("ends").alias("leaf")))

    # a node's own figures enter the totals on the path of its smallest member
    own = nodes.select("conv_id", "depth", "saved", "leaf")
    shards = paths.select("conv_id", "depth", "node", "parent").join(own, ["conv_id", "depth"], "left")
    shards = shards.repartition("conv_id").select(
        "depth", "node", "parent", F.col("leaf").isNotNull().cast("long").alias("own"),
        F.coalesce(F.col("leaf").cast("long"), F.lit(0)).alias("leaf"),
        F.coalesce("saved", F.lit(0)).alias("saved")).sortWithinPartitions(F.desc("depth"), "node")
    totals = shards.mapInArrow(_pass_up(queue_rows), _TOTALS).groupBy("depth", "node").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    ordered = F.array_sort(F.collect_list("conv_id"))
    together = paths.where("ends").groupBy("node", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.array_join(F.transform(ordered, lambda c: c.cast("string")), ",").alias("ids"))
    ends = together.repartition("node").sortWithinPartitions("node", "part").select(
        "node", "ids").mapInArrow(_digests, "node string, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, ["depth", "node"]).join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
