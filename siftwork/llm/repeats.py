"""Removal of word runs that already appear earlier in the corpus, by suffix automata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwork.llm.common import read, settled, without
from siftwork.llm.words import slices, window_codes, word_codes

#: Words of an anchor, a short run that is chosen from the content of each window alone.
ANCHOR = 6
#: Bytes of packed anchors that one task gathers, about.
GATHER_BYTES = 32 << 20
#: An anchor with this many occurrences, and more than one in ``HOT_SHARE`` of all, is split up.
#: So at most ``HOT_SHARE`` anchors, or 8 MB, are ever sent to all tasks.
HOT_COUNT, HOT_SHARE = 5_000, 1_000_000


def earlier_suffixes(words: list[int]) -> list[int]:
    """For each position, the length of the longest run ending there that also ends earlier.

    Builds the suffix automaton word by word. The suffix link of each newest state is
    the longest such run.
    """
    step: list[dict[int, int]] = [{}]
    link, size, last, found = [-1], [0], 0, []
    for word in words:
        new, at = len(step), last
        step.append({})
        size.append(size[last] + 1)
        link.append(0)
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            to = step[at][word]
            if size[to] > size[at] + 1:
                copy = len(step)
                step.append(dict(step[to]))
                size.append(size[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        found.append(size[link[new]])
        last = new
    return found


def window_anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """Position of each window's anchor: its run of ``ANCHOR`` words with the smallest code."""
    if len(codes) < window:
        return np.empty(0, np.int64)
    runs = window_codes(codes, ANCHOR)
    near = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR + 1)
    return near.argmin(axis=1) + np.arange(len(near))


def _texts(batch: pa.RecordBatch):
    """Each row's index and word codes."""
    for start, stop in slices(batch["text"]):
        codes, at, _ = word_codes(batch["text"][start:stop])
        for i in range(stop - start):
            yield start + i, codes[at[i]:at[i + 1]]


def _anchors(window: int, parts: int):
    """Packs the anchors of some texts by part. Those met twice are known to be repeated; their
    texts hear so at once, and the part gets only the count."""
    names = ["part", "known", "anchors", "rows", "counts"]

    def run(batches):
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            found, rows = [], []
            for i, codes in _texts(batch):
                at = np.unique(window_anchors(codes, window))
                if len(at):
                    found.append(window_codes(codes, ANCHOR)[at])
                    rows.append(np.full(len(at), keys[i]))
            if not found:
                continue
            anchors, rows = np.concatenate(found), np.concatenate(rows)
            distinct, first, inverse, counts = np.unique(
                anchors, return_index=True, return_inverse=True, return_counts=True)
            again = counts[inverse] > 1
            out = [(int(keys[0] % parts), True, anchors[again].tobytes(), rows[again].tobytes(), b"")]
            part = (distinct % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                out.append((int(part[at[0]]), False, distinct[at].tobytes(),
                            rows[first[at]].tobytes(), counts[at].astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
    return run


def _repeated(hot: int):
    """The anchors with several occurrences, packed by text; very frequent ones also by themselves."""
    def run(part: pa.Table) -> pa.Table:
        known = part["known"].to_numpy()
        pack = lambda name, kind, rows: np.frombuffer(
            b"".join(v for v, k in zip(part[name].to_pylist(), known) if k == rows), kind)
        anchors, rows = pack("anchors", np.uint64, False), pack("rows", np.int64, False)
        counts = pack("counts", np.int32, False)
        _, inverse = np.unique(anchors, return_inverse=True)
        total = np.bincount(inverse, weights=counts)[inverse] if len(anchors) else counts
        tell = (total > 1) & (counts == 1)
        frequent = np.unique(anchors[total >= hot])
        anchors = np.concatenate((anchors[tell], pack("anchors", np.uint64, True)))
        rows = np.concatenate((rows[tell], pack("rows", np.int64, True)))
        order = np.argsort(rows, kind="stable")
        anchors, rows = anchors[order], rows[order]
        cuts = np.flatnonzero(np.diff(rows)) + 1
        keys = rows[np.r_[0, cuts]] if len(rows) else rows
        packed = [a.tobytes() for a in np.split(anchors, cuts)] if len(rows) else []
        return pa.table({"row_key": pa.array([*keys.tolist(), None], pa.int64()),
                         "anchors": pa.array([*packed, frequent.tobytes()], pa.binary())})
    return run


def _pieces(window: int, hot: np.ndarray):
    """Cuts out the text around each repeated anchor, once for all its equal copies in a batch."""
    names = ["shard", "place", "row_key", "start", "windows", "words"]

    def run(batches):
        for batch in batches:
            keys, places = batch["row_key"].to_numpy(), batch["place"].to_numpy()
            seen: dict[tuple[int, int], tuple] = {}
            out = []
            wanted = batch["anchors"]
            for i, codes in _texts(batch):
                repeated = np.frombuffer(b"".join(wanted[i].as_py()), np.uint64)
                at = window_anchors(codes, window)
                if not len(at) or not len(repeated):
                    continue
                anchor = window_codes(codes, ANCHOR)[at]
                use = np.isin(anchor, repeated)
                alone = np.isin(anchor, hot)
                whole = window_codes(codes, window)
                begins = use & (alone | np.r_[True, at[1:] != at[:-1]])
                starts = np.flatnonzero(begins)
                ends = np.flatnonzero(use & (alone | np.r_[at[1:] != at[:-1], True]))
                shard = np.where(alone, whole, anchor).view(np.int64)
                for start, end in zip(starts.tolist(), ends.tolist()):
                    piece = (int(shard[start]), int(places[i]), int(keys[i]), start, end - start + 1,
                             codes[start:end + window])
                    name = (int(whole[start]), int(whole[end]))
                    first = seen.setdefault(name, piece)
                    if first is piece or first[1:4] == piece[1:4]:
                        continue
                    if piece[1:4] < first[1:4]:
                        seen[name], piece = piece, first
                    out.append((piece[2], *piece[1:5], None))  # its copy comes first
            out.extend((*p[:5], p[5].tobytes()) for p in seen.values())
            if out:
                kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    return run


def _match(window: int):
    """Streams the pieces of each shard, in corpus order, through its automaton."""
    def run(part: pa.Table) -> pa.Table:
        rows = sorted(zip(*(part[c].to_pylist() for c in
                            ("shard", "place", "row_key", "start", "windows", "words"))),
                      key=lambda r: r[:4])
        out: list[tuple[int, int, int]] = []
        group: list[tuple] = []
        for row in [*rows, (None,)]:
            if group and row[0] != group[0][0]:
                if len(group) > 1:
                    out.extend(_group_matches(group, window))
                group = []
            if row[0] is None:
                break
            if row[5] is None:
                out.append((row[2], row[3], row[4]))
            elif not group or group[-1][1:4] != row[1:4]:
                group.append(row)
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                        names=["row_key", "start", "windows"])
    return run


def _group_matches(group: list[tuple], window: int):
    words: list[int] = []
    for i, row in enumerate(group):
        words.extend(np.frombuffer(row[5], np.uint64).tolist())
        words.append(-1 - i)  # no run goes on into the next piece
    lengths, at = earlier_suffixes(words), 0
    for _, _, key, start, windows, _ in group:
        hits = [lengths[at + i + window - 1] >= window for i in range(windows)]
        at += windows + window
        run = 0
        for i, hit in enumerate([*hits, False]):
            if hit:
                run += 1
            elif run:
                yield key, start + i - run, run
                run = 0


def _remove(window: int, names: list[str], rejoin: bool):
    def run(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                texts = part["text"].to_pylist()
                _, at, edges = word_codes(part["text"])
                base, kept, total, removed = 0, [], [], []
                for i, (text, runs, copy) in enumerate(zip(
                        texts, part["__runs"].to_pylist(), part["__copy"].to_pylist())):
                    data = (text or "").encode()
                    words = (edges[:, at[i]:at[i + 1]] - base).T
                    base += len(data)
                    change = np.zeros(len(words) + 1, np.int64)
                    if copy and len(words) >= window:
                        change[0] = 1
                    for r in runs or ():
                        change[r["start"]] += 1
                        change[r["start"] + r["windows"] + window - 1] -= 1
                    keep = np.cumsum(change[:-1]) == 0
                    total.append(len(words))
                    removed.append(len(words) - int(keep.sum()))
                    kept.append(b" ".join([data[a:b] for a, b in words[keep].tolist()]).decode()
                                if rejoin or removed[-1] else text)
                made = {"text": pa.array(kept, pa.string()), "n_words": pa.array(total, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_arrays(
                    [made[n] if n in made else part[n] for n in names], names)
    return run


def remove_repeats(docs: DataFrame, window: int = 20, rejoin: bool = True) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one.
    Words are runs of anything but ASCII white space. Runs are judged on the texts as given.

    Each window has an anchor, a short run of words picked from its content, so equal windows
    have equal anchors. Text around anchors that occur once cannot repeat. The rest is cut
    into pieces and dealt by anchor into shards. Each shard is one suffix automaton, through
    which its pieces stream in corpus order; the matching statistics tell which windows were
    there before. Equal pieces are merged first, and the shard of a very frequent anchor is
    split by whole windows.

    ``docs`` has ``doc_id`` (bigint) and ``text``. Returns its rows and columns with the words kept,
    joined by one space, as ``text``, and adds ``n_words`` and ``n_removed`` (input columns of those
    names are replaced). With ``rejoin`` off, texts that lose nothing stay as they are. Null
    texts have no words. Null ids come last in the order. Rows with equal ids but different
    texts are ordered by a hash; repeated rows get the same result and do not count as earlier
    for each other.
    """
    last = (1 << 63) - 1
    given = without(docs, "n_words", "n_removed", "__row", "__runs", "__copy")
    row = F.xxhash64("doc_id", "text")
    docs = given.select(F.coalesce("doc_id", F.lit(last)).alias("place"), row.alias("row_key"), "text")
    slim = settled(docs.select("place", "row_key", F.xxhash64("text").alias("print"),
                               F.octet_length("text").alias("bytes")))
    size = slim.agg(F.sum("bytes")).first()[0] or 0
    # an anchor for about 45 bytes of text, with 20 bytes each
    parts = max(int(size * 20 / 45 / GATHER_BYTES) + 1, 12)
    firsts = slim.groupBy("print", "bytes").agg(F.min("place").alias("first"))
    copies = slim.join(firsts, ["print", "bytes"]).where("place <> first").select(
        "row_key", F.lit(None).cast("binary").alias("anchors"), F.lit(True).alias("copy"))

    anchors = docs.select("row_key", "text").mapInArrow(
        _anchors(window, parts),
        "part bigint, known boolean, anchors binary, rows binary, counts binary")
    repeated = settled(anchors.groupBy("part").applyInArrow(
        _repeated(max(HOT_COUNT, size // 45 // HOT_SHARE)), "row_key bigint, anchors binary"))
    hot = np.frombuffer(b"".join(bytes(r["anchors"]) for r in repeated.where(
        "row_key is null and length(anchors) > 0").select("anchors").collect()), np.uint64)

    told = repeated.where("row_key is not null").withColumn("copy", F.lit(False)).union(copies)
    told = told.groupBy("row_key").agg(F.collect_list("anchors").alias("anchors"),
                                       F.bool_or("copy").alias("copy"))
    pieces = docs.join(told.where("not copy"), "row_key").mapInArrow(
        _pieces(window, hot),
        "shard bigint, place bigint, row_key bigint, start int, windows int, words binary")
    runs = pieces.withColumn("part", F.pmod("shard", F.lit(8 * parts))).groupBy("part").applyInArrow(
        _match(window), "row_key bigint, start int, windows int")
    runs = runs.groupBy("row_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"), F.lit(False).alias("copy"))
    none = F.array().cast("array<struct<start:int,windows:int>>")
    marks = runs.union(copies.select("row_key", none, "copy").distinct()).toDF("__row", "__runs", "__copy")
    schema = T.StructType([*given.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return given.withColumn("__row", row).join(marks, "__row", "left").drop("__row").withColumn(
        "__copy", F.coalesce("__copy", F.lit(False))).mapInArrow(
        _remove(window, schema.names, rejoin), schema)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of all ``documents`` without runs of 20 words that came before."""
    return remove_repeats(read(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
