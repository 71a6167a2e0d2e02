"""Items alike by the users they share, and what that suggests to each user.

The pairs of items that a user joins grow with the square of the items they took, so pairs are
never rows of a table. Spark sends each user's items to the groups of items that they belong to;
a group counts the pairs of its own items as arrays and keeps only the nearest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that items are dealt to; a prime, so that regularly spaced ids spread over all of them.
ITEM_GROUPS = 251
#: Pairs held at once before they are counted.
PAIRS_AT_ONCE = 1 << 22
#: Similarities and scores are whole numbers of billionths.
UNIT = 10**9


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and each row's number of them."""
    return _numbers(column.flatten()), np.diff(_numbers(column.offsets))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _nearest(n: int) -> Callable:
    """For the items of one group, the ``n`` most similar items of all.

    Items are numbered as they appear. A pair is one integer, the group's item in its upper half; pairs
    are counted whenever enough have come together, so memory depends on the number of
    different pairs and not on the number of users.
    """
    def nearest(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = key[0].as_py()
        items, users = pd.Index([], dtype="int64"), np.empty(0, np.int64)
        pairs, both = np.empty(0, np.int64), np.empty(0, np.int64)
        held, size = [], 0

        def count() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            return (new, times) if not len(pairs) else _added(np.concatenate([pairs, new]), np.concatenate([both, times]))

        for batch in batches:
            values, lengths = _lists(batch.column("items"))
            codes = items.get_indexer(values)
            if (codes < 0).any():
                unseen, at = np.unique(values[codes < 0], return_index=True)
                users = np.r_[users, _lists(batch.column("users"))[0][codes < 0][at]]
                items = items.append(pd.Index(unseen))
                codes = items.get_indexer(values)
            own = np.flatnonzero(values % ITEM_GROUPS == group)
            row = np.repeat(np.arange(len(lengths)), lengths)[own]
            starts, lengths = (np.cumsum(lengths) - lengths)[row], lengths[row]
            parts = np.flatnonzero(np.diff(np.cumsum(lengths) // PAIRS_AT_ONCE)) + 1
            for o, s, k in zip(*(np.split(x, parts) for x in (own, starts, lengths))):
                held.append(np.repeat(codes[o] << 32, k) | codes[_spans(s, k)])
                size += len(held[-1])
                if size >= PAIRS_AT_ONCE:
                    (pairs, both), held, size = count(), [], 0
        pairs, both = count()
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        a, b, both = (x[a != b] for x in (a, b, both))
        either = users[a] + users[b] - both
        similarity = (2 * UNIT * both + either) // (2 * either)
        ids = items.to_numpy()
        out = []
        bounds = np.flatnonzero(np.r_[True, a[1:] != a[:-1], True]) if len(a) else []
        for start, end in zip(bounds[:-1], bounds[1:]):
            alike, others = similarity[start:end], ids[b[start:end]]
            least = max(1, np.partition(alike, -n)[-n] if len(alike) > n else 1)
            alike, others = alike[alike >= least], others[alike >= least]
            best = np.lexsort((others, -alike))[:n]
            if len(best):
                out.append((ids[a[start]], others[best], alike[best].astype(np.int32)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate(
                (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())))], ["item", "others", "similarity"])
    return nearest


def nearest_items(taken: DataFrame, n: int) -> DataFrame:
    """Per item of ``taken`` (distinct ``user``, ``item``), its ``n`` most similar items, ties to the smaller id.

    The similarity of two items is the share of their users who took both, in billionths, rounded half up.
    Items without a similar one have no row.
    """
    users = taken.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    baskets = taken.where("user IS NOT NULL").join(users, "item").groupBy("user").agg(
        F.collect_list(F.struct("item", "users")).alias("took")).where(F.size("took") > 1)
    dealt = baskets.select(F.col("took.item").alias("items"), F.col("took.users").alias("users"), F.explode(
        F.array_distinct(F.transform("took", lambda x: F.pmod(x["item"], F.lit(ITEM_GROUPS))))).alias("group"))
    return dealt.groupBy("group").applyInArrow(
        _nearest(n), "item bigint, others array<bigint>, similarity array<int>")


def _suggested(n: int) -> Callable:
    """The ``n`` best suggestions per user, from rows in order of users."""
    def best(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks().to_batches(max_chunksize=max(1, len(rows)))[0]
        user, item = _numbers(rows.column("user")), _numbers(rows.column("item"))
        others, lengths = _lists(rows.column("others"))
        who = np.cumsum(np.r_[False, user[1:] != user[:-1]])
        # what a user took counts so far below zero that it is never suggested
        scores = np.r_[_lists(rows.column("similarity"))[0], np.full(len(item), -(1 << 62) // len(item))]
        codes, ids = pd.factorize(np.r_[others, item])
        keys = np.r_[np.repeat(who, lengths), who] << 32 | codes
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        total = np.add.reduceat(scores[order], first)
        keys, total = keys[first][total > 0], total[total > 0]
        whose, others = keys >> 32, ids[keys & 0xFFFFFFFF]
        span = int(total.max(initial=0)) + 1
        if len(whose) and (int(whose[-1]) + 1) * span < 1 << 63:
            # only what reaches a user's n-th best score has to be put in order
            place = whose * span + (span - 1 - total)
            start = np.flatnonzero(np.r_[True, whose[1:] != whose[:-1]])
            count = np.diff(np.r_[start, len(whose)])
            worst = np.sort(place)[start + np.minimum(count, n) - 1]
            kept = place <= np.repeat(worst, count)
            whose, others, total = whose[kept], others[kept], total[kept]
        order = np.lexsort((others, -total, whose))
        whose, others, total = whose[order], others[order], total[order]
        rank = np.arange(len(whose)) - np.searchsorted(whose, whose) + 1
        top = rank <= n
        return pa.RecordBatch.from_arrays(
            [pa.array(user[np.searchsorted(who, whose[top])]), pa.array(rank[top].astype(np.int32)),
             pa.array(others[top]), pa.array(total[top])], ["user", "rank", "item", "score"])

    def suggested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is None:
                if held is not None and len(held):
                    yield best(held)
            elif len(batch):
                # the last user's rows may go on in the next batch
                users = _numbers(batch.column("user"))
                cut = int(np.searchsorted(users, users[-1]))
                part = pa.Table.from_batches([batch])
                if held is not None and (cut or held.column("user")[-1].as_py() != users[-1]):
                    yield best(pa.concat_tables([held, part.slice(0, cut)]))
                    held = part.slice(cut)
                elif held is not None:
                    held = pa.concat_tables([held, part])
                else:
                    if cut:
                        yield best(part.slice(0, cut))
                    held = part.slice(cut)
    return suggested


def suggestions(taken: DataFrame, nearest: DataFrame, n: int) -> DataFrame:
    """Per user up to ``n`` items they did not take, by the summed similarity to those they took.

    ``nearest`` has one short row per item, so it is sent to every task and each user's rows stay together.
    They grow in that join; a fixed number of partitions keeps them from being merged before it.
    """
    parts = int(taken.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = taken.where("user IS NOT NULL").repartition(parts, "user").join(F.broadcast(nearest), "item")
    return rows.select("user", "item", "others", "similarity").sortWithinPartitions("user").mapInArrow(
        _suggested(n), "user bigint, rank int, item bigint, score bigint")
