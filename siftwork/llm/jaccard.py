"""Jaccard join of word shingles with signature trees."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.common import read, settled
from siftwork.operators.components import components
from siftwork.llm.words import mix, shingle_set, slices, word_codes

#: Min-hashes that form one band key.
ROWS = 6
#: Sets of a group that a task compares with another such block, and those in a leaf.
BLOCK, LEAF = 1500, 48
#: Sketches of a band bucket that a task compares with another such block.
SKETCH_BLOCK = 8_000
#: What is known of each text before sets are compared.
SIGNED = "doc_id bigint, mark bigint, n_shingles bigint, print bigint, keys array<bigint>, sketch array<bigint>"
#: Bits of a set's signature.
BITS = 2048


def band_count(threshold: float, miss: float) -> int:
    """Bands after which a pair right at the threshold shares none with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - threshold ** ROWS))


def sketch_distance(bands: int, threshold: float, miss: float) -> int:
    """Bits in which the sketches of a pair right at the threshold differ at most, but for a
    chance of ``miss``. A bit differs when its min-hashes do and their bits are not equal by luck."""
    n, p = bands * ROWS, (1 - threshold) / 2
    above = 1.0
    for k in range(n):
        above -= math.comb(n, k) * p ** k * (1 - p) ** (n - k)
        if above < miss:
            return k
    return n


def band_keys(shingles: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit key per band of ``ROWS`` min-hashes, and a sketch with one bit per min-hash."""
    rng = np.random.default_rng(5)
    factor = rng.integers(0, 2**31, bands * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, bands * ROWS).astype(np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(bands * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 256):
        part = short[None, at:at + 256] * factor[:, None]
        part ^= shift[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    key = np.arange(bands, dtype=np.uint64)
    for row in low.reshape(bands, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    bits = np.packbits(mix(low.astype(np.uint64)) >> np.uint64(63) != 0)
    return key, np.pad(bits, (0, -len(bits) % 8)).view(np.int64)


def _signatures(width: int, bands: int):
    def run(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                codes, at, _ = word_codes(batch["text"][start:stop], lower=True)
                sets = [shingle_set(codes[a:b], width) for a, b in zip(at, at[1:])]
                prints = [int(mix(s + np.uint64(len(s))).sum(dtype=np.uint64)) for s in sets]
                keys, sketches = zip(*(band_keys(s, bands) if len(s) else (None, None) for s in sets))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], batch["mark"][start:stop],
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array(prints, np.uint64).view(np.int64)),
                     pa.array([k if k is None else k.view(np.int64) for k in keys], pa.list_(pa.int64())),
                     pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "mark", "n_shingles", "print", "keys", "sketch"])
    return run


def sketch_links(sketches: np.ndarray, most: int) -> np.ndarray:
    """For each sketch the first one that leads to it in steps of at most ``most`` bits.

    Whatever a step reaches is not compared again, so copies of one text cost one step.
    """
    first, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            near = np.bitwise_count(sketches[left] ^ sketches[reached.pop()]).sum(axis=1) <= most
            first[left[near]] = start
            reached.extend(left[near])
            left = left[~near]
    return first


def _sketched(most: int):
    """Links between the documents of each cell; the rows of a cell follow each other."""
    def links(cell: pa.Table) -> pa.RecordBatch:
        ids = cell["doc_id"].to_numpy()
        sketches = cell["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        names = np.stack([cell[c].to_numpy() for c in ("key", "left", "right")])
        starts = np.flatnonzero(np.r_[True, (names[:, 1:] != names[:, :-1]).any(axis=0)])
        first = np.concatenate([a + sketch_links(sketches[a:b], most)
                                for a, b in zip(starts, [*starts[1:], len(ids)])])
        a, b = ids, ids[first]
        pairs = np.unique(np.stack([a, b])[:, a != b], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches):
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            names = np.stack([rows[c].to_numpy() for c in ("key", "left", "right")])
            whole = int(np.flatnonzero((names != names[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if whole:
                yield links(rows[:whole])
            kept = rows[whole:]
        if kept is not None:
            yield links(kept)
    return run


def _in_blocks(rows: DataFrame, spread: str) -> DataFrame:
    """A copy of each row for every pair of blocks (``left``, ``right``) that its ``block`` is in.
    Rows are dealt to as many ``blocks`` as they name by a hash of ``spread``."""
    return (rows.withColumn("block", F.pmod(F.xxhash64(spread), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}))


def _shingles(width: int):
    def run(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                codes, at, _ = word_codes(batch["text"][start:stop], lower=True)
                sets = [shingle_set(codes[a:b], width).tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][start:stop] for c in ("doc_id", "print", "copies", "group", "blocks")),
                     pa.array(sets, pa.binary())],
                    ["doc_id", "print", "copies", "group", "blocks", "shingles"])
    return run


class SignatureTree:
    """Sets ordered by size in a binary tree. A node holds the union of its sets' bitmaps,
    their range of sizes, and the most elements that share a bit with another in one set."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        leaves = 1 << max(0, math.ceil(math.log2(max(1, len(sets) / LEAF))))
        self.members = np.array_split(np.arange(len(sets)), leaves)
        bits = np.zeros((len(sets), BITS), bool)
        for row, s in zip(bits, sets):
            row[(s % np.uint64(BITS)).astype(np.int64)] = True
        spare = sizes - bits.sum(axis=1)
        fold = lambda f, x, none: np.array([f(x[m]) if len(m) else none for m in self.members])
        level = [np.packbits(np.stack([bits[m].any(axis=0) for m in self.members]), axis=1),
                 fold(np.min, sizes, 1 << 40), fold(np.max, sizes, 0), fold(np.max, spare, 0)]
        self.levels = [level]
        while len(level[0]) > 1:
            join = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            level = [f(x[::2], x[1::2]) for f, x in zip(join, level)]
            self.levels.append(level)

    def leaf_pairs(self, threshold: float) -> np.ndarray:
        """Descend from the root paired with itself, and keep the pairs of nodes whose sets could
        overlap enough for the threshold."""
        pairs = np.zeros((1, 2), np.int64)
        for bits, least, most, spare in reversed(self.levels):
            if len(bits) > 1:
                pairs = (2 * pairs[:, None, :] + np.array([[0, 0], [0, 1], [1, 0], [1, 1]])).reshape(-1, 2)
                pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
            a, b = pairs.T
            shared = np.concatenate([np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64)
                                     for x, y in zip(np.array_split(a, len(a) // 4096 + 1),
                                                     np.array_split(b, len(a) // 4096 + 1))])
            overlap = np.minimum(shared + np.minimum(spare[a], spare[b]), np.minimum(most[a], most[b]))
            pairs = pairs[overlap * (1 + threshold) >= threshold * (least[a] + least[b]) - 1e-6]
        return pairs


class Leaf:
    """The distinct elements of some sets, and where each set has them."""

    def __init__(self, sets: list[np.ndarray]):
        self.codes, columns = np.unique(np.concatenate(sets), return_inverse=True)
        self.columns, self.sizes = columns.astype(np.int32), np.array([len(s) for s in sets])

    def table(self, places: np.ndarray, start: int, stop: int) -> np.ndarray:
        """A row per set, with 1 where it has the element of that place."""
        place = places[self.columns]
        keep = (place >= start) & (place < stop)
        out = np.zeros((len(self.sizes), stop - start), np.float32)
        out[np.repeat(np.arange(len(self.sizes)), self.sizes)[keep], place[keep] - start] = 1
        return out


def overlaps(left: Leaf, right: Leaf) -> np.ndarray:
    """Exact size of the intersection of each left set with each right one."""
    at = np.minimum(np.searchsorted(right.codes, left.codes), len(right.codes) - 1)
    common = right.codes[at] == left.codes
    count, width = int(common.sum()), 1 << 14
    left_places = np.where(common, np.cumsum(common) - 1, -1)
    right_places = np.full(len(right.codes), -1)
    right_places[at[common]] = np.arange(count)
    both = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, count, width):
        stop = min(count, start + width)
        both += (left.table(left_places, start, stop) @ right.table(right_places, start, stop).T).astype(np.int64)
    return both


def linked(sets: list[np.ndarray], ids: np.ndarray, percent: int, copies: np.ndarray | None = None,
           sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Join the sets with themselves: for each set the smallest id that links lead to, and the
    number of its links, where a set counts as often as it has ``copies``.

    A pair of different ids links when 100 * intersection >= percent * union. If there are two ``sides``, only
    sets of different sides are paired.
    """
    sizes = np.array([len(s) for s in sets])
    copies = np.ones(len(sets), np.int64) if copies is None else copies
    one = sides is None or len(np.unique(sides)) < 2
    sides = np.zeros(len(sets), np.int64) if one else sides
    order = np.lexsort((sizes, sides))
    tree = SignatureTree([sets[i] for i in order])
    members = [order[m] for m in tree.members]
    leaves = [Leaf([sets[i] for i in m]) if len(m) else None for m in members]
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for a, b in tree.leaf_pairs(percent / 100):
        x, y = members[a], members[b]
        if not len(x) or not len(y):
            continue
        paired = ids[x][:, None] != ids[y][None, :]
        if not one:
            paired &= sides[x][:, None] != sides[y][None, :]
        if not paired.any():
            continue
        both = overlaps(leaves[a], leaves[b])
        near = paired & (100 * both >= percent * (sizes[x][:, None] + sizes[y][None, :] - both))
        links[x] += near @ copies[y]
        if a != b:
            links[y] += near.T @ copies[x]
        while len(apart := np.argwhere(near & (label[x][:, None] != label[y][None, :]))):
            i, j = label[x[apart[0, 0]]], label[y[apart[0, 1]]]
            label[label == max(i, j)] = min(i, j)
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label], links


def _join(percent: int):
    def run(cell: pa.Table) -> pa.Table:
        _, once = np.unique(cell["print"].to_numpy(), return_index=True)  # repeated rows
        cell = cell.take(pa.array(once))
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()]
        across = cell["left"][0].as_py() != cell["right"][0].as_py()
        least, links = linked(sets, cell["doc_id"].to_numpy(), percent, cell["copies"].to_numpy(),
                              cell["block"].to_numpy() if across else None)
        if across and len(np.unique(cell["block"].to_numpy())) < 2:
            links[:] = 0  # the other block is empty
        found = pa.table({"a": cell["doc_id"], "b": least, "print": cell["print"], "links": links})
        return found.filter(pa.array(links > 0))
    return run


def candidate_groups(signed: DataFrame, most: int) -> DataFrame:
    """``doc_id`` and ``group`` of documents that may be similar to another one.

    ``signed`` has ``doc_id``, ``keys`` and ``sketch``. Documents meet through equal keys, and
    sketches of similar ones differ in at most ``most`` bits. Unrelated texts that share a
    template meet as well, so only close sketches link. Each document is compared with the
    first one of its band bucket. Where all are close to that one, the bucket is linked; in
    any other bucket all documents are compared.
    """
    keyed = signed.select("doc_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"),
                                    F.count("*").alias("n")).where("hub <> last").drop("last")
    met = keyed.join(hubs, "key").where("doc_id <> hub").groupBy(
        F.col("doc_id").alias("a"), F.col("hub").alias("b")).agg(F.collect_set(
            F.struct("key", F.ceil(F.col("n") / SKETCH_BLOCK).cast("int").alias("blocks"))).alias("buckets"))
    side = lambda c: signed.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + n)
    tried = settled(met.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "buckets", (apart > most).alias("far")))
    listed = tried.select("a", "b", "far", F.inline("buckets"))
    open_buckets = listed.where("far").select(F.col("b").alias("doc_id"), "key", "blocks").distinct()
    in_open = listed.join(open_buckets.select("key"), "key", "left_semi").select(
        F.col("a").alias("doc_id"), "key", "blocks").union(open_buckets)
    cells = _in_blocks(in_open.join(signed.select("doc_id", "sketch"), "doc_id"), "doc_id").select(
        "key", "left", "right", "doc_id", "sketch")
    more = cells.repartition("key", "left", "right").sortWithinPartitions(
        "key", "left", "right").mapInArrow(_sketched(most), "a bigint, b bigint")
    return components(tried.where("not far").select("a", "b").union(more)).select(
        F.col("id").alias("doc_id"), F.col("component_id").alias("group"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, miss: float = 1e-9) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, and close the links to components.

    ``docs`` has ``doc_id`` (bigint) and ``text``. Words are runs of anything but ASCII white
    space, with A-Z in lower case. A text with fewer words is one shingle. Documents with equal
    sets are merged. Sets that may be similar meet through band keys of min-hashes, which
    miss a pair right at the threshold with probability ``miss``. Sets that meet are
    grouped by sketches of the same min-hashes, which miss such a pair as rarely. Each
    group is then joined exactly by a signature tree. Groups too large for one task are
    split into blocks, and every pair of blocks is joined in a task of its own.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, the smallest
    ``doc_id`` reachable by links, and ``n_links``, how many other documents link directly with
    the row's text (one with several texts counts for each distinct set that links). Texts that are null or have no word link with nothing.
    Rows with equal ids are one document with several texts. Rows without an id link with
    nothing and have no component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    bands = band_count(percent / 100, miss)
    signed = settled(docs.mapInArrow(_signatures(width, bands), SIGNED))
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    merged = settled(linkable.groupBy("n_shingles", "print").agg(
        F.min(F.struct("doc_id", "mark")).alias("first"), F.count_distinct("doc_id").alias("copies"))
        .select("n_shingles", "print", "first.doc_id", "first.mark", "copies"))
    firsts = linkable.join(merged.select("doc_id", "mark", "n_shingles", "print"),
                           ["doc_id", "mark", "n_shingles", "print"])
    groups = settled(candidate_groups(firsts, sketch_distance(bands, percent / 100, miss)))
    members = merged.join(groups, "doc_id").select("doc_id", "mark", "print", "copies", "group")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    shingles = docs.join(members.join(sizes, "group"), ["doc_id", "mark"]).select(
        "doc_id", "text", "print", "copies", "group", "blocks").mapInArrow(
        _shingles(width), "doc_id bigint, print bigint, copies bigint, group bigint, blocks int, "
                          "shingles binary")
    cells = _in_blocks(shingles, "print").select(
        "group", "left", "right", "block", "doc_id", "print", "copies", "shingles")
    found = settled(cells.groupBy("group", "left", "right").applyInArrow(
        _join(percent), "a bigint, b bigint, print bigint, links bigint"))

    links = found.groupBy("print").agg(F.sum("links").alias("links"))
    counted = merged.join(links, "print", "left").select(
        "n_shingles", "print", F.col("doc_id").alias("rep"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = settled(signed.select("doc_id", "n_shingles", "print")
                   .join(counted, ["n_shingles", "print"], "left")
                   .select("doc_id", "n_shingles", "rep", F.when(
                       F.col("doc_id").isNotNull(), F.col("n_links")).alias("n_links")))
    joined = components(found.select("a", "b").union(
        rows.where("doc_id is not null and rep is not null").select("doc_id", "rep")))
    return (rows.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate texts over all ``documents``."""
    return near_duplicates(read(spark, base, "documents"))
