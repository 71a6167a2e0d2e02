"""Stretches of words that repeat themselves, such as a line printed over and over.

A run of period q is a stretch in which words q apart are equal. At its first word, the text and
the text q words on agree for at least q words. So suffixes are united into classes by
decreasing common prefix. Where the positions of two classes become neighbours at a distance
within that prefix, a run begins or goes on.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwork.llm.common import without
from siftwork.llm.words import mix, slices, window_codes, word_codes

#: Bytes of text searched at once, unless a single text is longer.
SEARCH_BYTES = 1 << 20

_RUN = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def run_openings(codes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` words occur again in the text after a different word, with all
    places of those words. No run with ``width`` words more than its period begins elsewhere."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:max(0, len(codes) - width + 1)] == text[width - 1:])
    if not len(at):
        return at
    key = mix(window_codes(codes, width)[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    at, key = at[order], key[order]
    before = np.r_[np.uint64(0), codes[:-1]]
    before[first[:-1][first[:-1] < len(codes)]] = 0  # nothing stands before a text
    before = before[at]
    heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    differ = np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads)
    return np.sort(at[np.repeat(differ, np.diff(np.r_[heads, len(at)]))])


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the 1, 2, 4, ... words from each position on, until all differ. The last word of each
    text must be unlike any other word."""
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while int(ranks[-1].max()) + 1 < len(words):
        last, step = ranks[-1].astype(np.int64), 1 << (len(ranks) - 1)
        then = np.r_[last[step:] + 1, np.zeros(min(step, len(last)), np.int64)]
        ranks.append(np.unique(last * (len(words) + 1) + then, return_inverse=True)[1].astype(np.int32))
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on agree."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        length += (ranks[k][a + length] == ranks[k][b + length]).astype(np.int64) << k
    return length


def neighbours_within(places: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Rows (position, distance, common prefix) of positions that become neighbours in a class at a
    distance within their common prefix.

    ``places`` are in the order of their suffixes, and ``common`` holds the common prefix of each with
    the next. Classes are united by decreasing common prefix, down to ``least``. Each keeps its
    positions in order, and the smaller one is put into the larger one.
    """
    root = list(range(len(places)))
    members = [[p] for p in places.tolist()]
    found = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for k in np.argsort(-common, kind="stable")[:int((common >= least).sum())].tolist():
        within, a, b = int(common[k]), top(k), top(k + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        for i, place in enumerate(small):
            at = bisect_left(large, place)
            if at and place - large[at - 1] <= within and (not i or small[i - 1] < large[at - 1]):
                found.append((large[at - 1], place - large[at - 1], within))
            if at < len(large) and large[at] - place <= within and (
                    i + 1 == len(small) or small[i + 1] > large[at]):
                found.append((place, large[at] - place, within))
        if 8 * len(small) < len(large):
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        root[b], members[b] = a, None
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(codes: np.ndarray, first: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs as rows (start, length, period), ordered by start, then period.

    ``codes`` are the words of several texts, of which text i begins at ``first[i]``; the last
    entry is the end. A run has its smallest period, at least ``shortest`` words and at
    least two periods, and no neighbouring word extends it. Starts count from the first text's start.
    """
    none, least = np.empty((0, 3), np.int64), max(1, (shortest + 1) // 2)
    openings = run_openings(codes, first, least)
    if not len(openings):
        return none
    # only texts with such openings are sorted; each ends in a word of its own
    text = np.searchsorted(first, openings, "right") - 1
    chosen = np.unique(text)
    sizes = first[chosen + 1] - first[chosen]
    begins = np.cumsum(np.r_[0, sizes + 1])
    shift = np.repeat(first[chosen] - begins[:-1], sizes + 1)
    words = np.unique(codes, return_inverse=True)[1][
        np.minimum(np.arange(begins[-1]) + shift, len(codes) - 1)].astype(np.int64)
    words[begins[1:] - 1] = len(codes) + np.arange(len(chosen))
    ranks = suffix_ranks(words)
    places = openings - (first[chosen] - begins[:-1])[np.searchsorted(chosen, text)]
    places = places[np.argsort(ranks[-1][places])]
    seeds = neighbours_within(places, common_prefixes(ranks, places[:-1], places[1:]), least)
    start, period, common = seeds.T
    whole = np.isin(start, begins) | (words[start - 1] != words[start + period - 1])
    whole &= period + common >= shortest
    runs = np.stack((start + shift[start], period + common, period), 1)[whole]
    if not len(runs):
        return none
    # a multiple of a run's period yields the same stretch again
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(shortest: int, names: list[str]):
    def run(batches):
        for batch in batches:
            texts = batch["text"]
            for start, stop in slices(texts, SEARCH_BYTES):
                part = batch.slice(start, stop - start)
                codes, first, _ = word_codes(part["text"])
                runs = find_runs(codes, first, shortest)
                edges = np.zeros(len(codes) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges[:-1]) == 0
                kept_before = np.r_[0, np.cumsum(kept)]
                left = []
                for i, text in enumerate(part["text"].to_pylist()):
                    words = (text or "").encode().split()
                    a, b = first[i], first[i + 1]
                    if kept_before[b] - kept_before[a] < b - a:
                        words = compress(words, kept[a:b].tolist())
                    left.append(None if text is None else b" ".join(words).decode())
                offsets = np.searchsorted(runs[:, 0], first)
                runs[:, 0] -= first[np.searchsorted(first, runs[:, 0], "right") - 1]
                values = pa.StructArray.from_arrays(
                    [pa.array(c) for c in np.ascontiguousarray(runs.T)], ["start", "length", "period"])
                new = {"text": pa.array(left, pa.string()),
                       "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part[n]
                                                  for n in names], names)
    return run


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Keep one period of every run of repeated words in ``text``, and list the runs in ``runs``.

    Words are runs of anything but ASCII white space. A run is a longest stretch of at least ``shortest``
    words that consists of two or more periods; ``runs`` gives its ``start`` (word number from 0),
    ``length`` and smallest ``period``, ordered by start and period. A word goes if any run has it after
    that run's first period. The words left are joined by one space.

    Each text is searched whole and on its own, so repeated rows have equal results. A null text stays null
    and has no runs. Other columns pass through; one named ``runs`` is replaced.
    """
    docs = without(docs, "runs")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", _RUN)])
    return docs.mapInArrow(_search(shortest, schema.names), schema)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest run, and digests of all runs and of the text left.

    Of equally long runs, the first counts, then the one of smallest period.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        "best.length", (-F.col("best.period")).alias("period"),
        F.expr("-(1000 * best.length div best.period)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
