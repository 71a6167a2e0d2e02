"""Sampled subword segmentations without replacement, and their decoding."""

from __future__ import annotations

import heapq
import math
import os
import random
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwork.llm.common import read, without
from siftwork.llm.words import mix, prefix_sums, slices, span_codes

#: Bytes of text whose distinct words share one lattice.
LATTICE_BYTES = 1 << 20
#: Pieces turned back into text at once, unless a single text has more.
DECODED_PIECES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> bytes:
    """The vocabulary ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on the seeds alone."""
    return ((mix(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _openings(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of the four bytes from each position on."""
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    four = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    return (four * np.uint32(0x9E3779B1)) >> np.uint32(16)


class Vocabulary:
    """Pieces as byte strings, with weights that fall with their rank.

    A piece has the weight 1 / (rank + 2) to the power of ``sharpness``. A byte that belongs to
    no character of the vocabulary is a piece of its own.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        known: dict[bytes, tuple[int, float]] = {}
        for i in range(vocab.get_piece_size()):
            piece = vocab.id_to_piece(i)
            if vocab.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif vocab.is_control(i) or vocab.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace("▁", " ").encode())
                rank = min(-vocab.get_score(i), float(vocab.get_piece_size()))
                known.setdefault(self.bytes_of[-1], (i, -sharpness * np.log(rank + 2)))
        self.rare = -sharpness * np.log(vocab.get_piece_size() + 2.0)
        self.table, self.opens = [], []
        for size in range(1, max(map(len, known)) + 1):
            pieces = [p for p in known if len(p) == size]
            sums = prefix_sums(np.frombuffer(b"".join(pieces), np.uint8))
            starts = np.arange(len(pieces)) * size
            codes = span_codes(sums, starts, starts + size) if pieces else np.empty(0, np.uint64)
            order = np.argsort(codes)
            opens = np.zeros(1 << 16, bool)  # most positions are ruled out by four bytes
            opens[_openings(np.frombuffer(b"".join(pieces), np.uint8))[starts]] = True
            self.opens.append(opens if size >= 4 else None)
            self.table.append((codes[order], np.array([known[p][0] for p in pieces], np.int32)[order],
                               np.array([known[p][1] for p in pieces], np.float32)[order]))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.bytes_of[i] for i in ids]).decode()[1:]


@lru_cache(maxsize=1)
def _vocabulary(model: bytes, sharpness: float = 1.0) -> Vocabulary:
    """The vocabulary, built once for all tasks of a worker."""
    return Vocabulary(model, sharpness)


class Lattice:
    """All segmentations of some units of text, which no piece crosses.

    An edge is a piece that can start at a byte position. The edges of a position lie side by
    side, the likeliest first, each with its chance given the weights of all
    segmentations of the rest of the unit.
    """

    def __init__(self, vocab: Vocabulary, data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        n = len(data)
        sums, at = prefix_sums(data), np.arange(n, dtype=np.int32)
        left = (np.repeat(stops, stops - starts) - at).astype(np.int32)
        self.count, found = np.zeros(n, np.uint8), []

        def add(position, size, ids, weights):
            found.append((position, self.count[position], size, ids, weights.astype(np.float32)))
            self.count[position] += 1

        character = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        known, fits = np.zeros(n, bool), at
        opening = _openings(data)
        for size, (codes, ids, weights) in enumerate(vocab.table, 1):
            fits = fits[left[fits] >= size]
            likely = fits if size < 4 else fits[vocab.opens[size - 1][opening[fits]]]
            if not len(codes) or not len(likely):
                continue
            own = span_codes(sums, likely, likely + size)
            near = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            hit = codes[near] == own
            add(likely[hit], size, ids[near[hit]], weights[near[hit]])
            if size <= 4:
                whole = likely[hit]
                known[whole[character[whole] == size]] = True
        # bytes of characters that are no piece
        lead = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, at, 0))
        bare = at[~known[lead]]
        add(bare, 1, vocab.byte_ids[data[bare]], np.full(len(bare), vocab.rare))

        order = np.argsort(left, kind="stable")  # the ends of units first
        self.begin = np.empty(n, np.int32)
        self.begin[order] = np.cumsum(self.count[order], dtype=np.int32) - self.count[order]
        edges = int(self.count.sum(dtype=np.int64))
        self.size, self.ids = np.empty(edges, np.uint8), np.empty(edges, np.int32)
        self.chance, to = np.empty(edges, np.float32), np.empty(edges, np.int32)
        while found:
            position, nth, size, ids, weights = found.pop()
            slot = self.begin[position] + nth
            self.size[slot], self.ids[slot], self.chance[slot] = size, ids, weights
            to[slot] = position + size
        total = np.full(n + 1, -np.inf)
        levels = np.flatnonzero(np.r_[True, np.diff(left[order]) > 0, True]) if n else [0]
        for first, last in zip(levels, levels[1:]):
            nodes = order[first:last]
            nodes = nodes[self.count[nodes] > 0]  # no piece starts inside a character
            if not len(nodes):
                continue
            low, counts = int(self.begin[nodes[0]]), self.count[nodes]
            edge = slice(low, int(self.begin[nodes[-1]]) + int(counts[-1]))
            group = self.begin[nodes] - low
            path = self.chance[edge] + np.where(self.size[edge] == left[nodes[0]], 0.0, total[to[edge]])
            top = np.maximum.reduceat(path, group)
            top[top == -np.inf] = 0.0
            chance = np.exp(path - np.repeat(top, counts))
            mass = np.add.reduceat(chance, group)
            with np.errstate(divide="ignore"):
                total[nodes] = top + np.log(mass)
            best = np.flatnonzero(chance == 1.0)[::-1]
            likeliest = group.copy()
            likeliest[np.repeat(np.arange(len(nodes)), counts)[best]] = best
            self.chance[edge] = chance / np.repeat(np.maximum(mass, 1e-300), counts)
            for values in (self.chance, self.size, self.ids):
                here, there = low + group, low + likeliest
                values[here], values[there] = values[there], values[here]

    def draw(self, starts: np.ndarray, stops: np.ndarray, seeds: np.ndarray):
        """A segmentation of each unit: all piece ids, each unit's number of them, and its log
        probability."""
        at, active = starts.copy(), np.arange(len(starts))
        counts, log_p, taken = np.zeros(len(starts), np.int64), np.zeros(len(starts)), []
        while len(active):
            here = at[active]
            u = uniform(seeds[active] + counts[active].astype(np.uint64) * _STEP)
            edge, last = self.begin[here], self.begin[here] + self.count[here] - 1
            on = np.flatnonzero((u >= self.chance[edge]) & (edge < last))
            while len(on):
                u[on] -= self.chance[edge[on]]
                edge[on] += 1
                on = on[(u[on] >= self.chance[edge[on]]) & (edge[on] < last[on])]
            taken.append((active, self.ids[edge]))
            log_p[active] += np.log(np.maximum(self.chance[edge], 1e-300))
            counts[active] += 1
            at[active] = here + self.size[edge]
            active = active[at[active] < stops[active]]
        offsets = np.cumsum(counts) - counts
        flat = np.empty(counts.sum(), np.int32)
        for step, (rows, ids) in enumerate(taken):
            flat[offsets[rows] + step] = ids
        return flat, counts, log_p

    def edges(self, at: int) -> list[tuple[float, int, int]]:
        """Chance, size and id of each piece that can start at a position."""
        own = slice(self.begin[at], self.begin[at] + self.count[at])
        return [e for e in zip(self.chance[own].tolist(), self.size[own].tolist(), self.ids[own].tolist())
                if e[0] > 0]


def _below(bound: float, free: float) -> float:
    """A Gumbel value, conditioned to lie below ``bound``."""
    low = min(bound, free)
    return low - math.log1p(math.exp(low - max(bound, free)))


class _Search:
    """Best-first search for the segmentations of one text with the largest perturbed weights.

    A node of the tree stands for all segmentations that agree with a found one up to some
    unit and differ there. The largest perturbed weight below a node is drawn without
    visiting it, so only the best node is ever opened.
    """

    def __init__(self, lattice: Lattice, starts, stops, draws, seed: int):
        self.lattice, self.starts, self.stops, self.draws = lattice, starts, stops, draws
        self.random, self.nodes = random.Random(seed), []

    def _gumbel(self) -> float:
        return -math.log(-math.log(self.random.random() or 2.0 ** -54))

    def _other(self, unit: int, taken: dict[tuple[int, ...], float]) -> tuple[tuple[int, ...], float]:
        """A segmentation of a unit that was not taken before, drawn by its probability among those.

        At each position, a piece weighs what the taken segmentations leave of its chance.
        """
        at, stop, ids, log_p = int(self.starts[unit]), int(self.stops[unit]), [], 0.0
        gone = [(path, math.exp(p)) for path, p in taken.items()]
        while at < stop:
            edges = self.lattice.edges(at)
            left = [1 - sum(p for path, p in gone if path[len(ids)] == piece) / chance
                    for chance, _, piece in edges]
            least = min(1e-9, max(left))  # less than that is rounding
            weights = [edge[0] * share if share >= least else 0.0 for edge, share in zip(edges, left)]
            chance, size, piece = self.random.choices(edges, weights)[0]
            gone = [(path, p / chance) for path, p in gone if path[len(ids)] == piece]
            ids.append(piece)
            log_p += math.log(chance)
            at += size
        return tuple(ids), log_p

    def _branch(self, path: int, log_p: np.ndarray, first: int, bound: float, samples: int) -> None:
        """Add the nodes that leave a found segmentation at ``first`` or later. No more than
        ``samples`` nodes are ever opened, so only that many of the best can matter."""
        start, length = float(log_p[:first].sum()), 64
        while True:
            own = log_p[first:first + length]
            if not len(own):
                return
            agreed = start + np.cumsum(own)
            with np.errstate(divide="ignore"):
                rest = agreed - own + np.log(-np.expm1(np.minimum(own, 0.0)))
            rest[own > -1e-6] = -np.inf  # rounding, not another segmentation
            # a Gumbel value of 53 bits lies between -4 and 37
            kth = max(0, len(rest) - samples)
            least = np.partition(rest, kth)[kth] - 41
            if agreed[-1] < least or first + length >= len(log_p):  # later nodes weigh even less
                break
            length *= 4
        near = np.flatnonzero((rest >= least) & (rest > -np.inf))
        seed = np.uint64(self.random.getrandbits(64))
        free = rest[near] - np.log(-np.log(uniform(seed + near.astype(np.uint64) * _STEP)))
        for i in np.argsort(-free)[:samples].tolist():
            heapq.heappush(self.nodes, (-_below(bound, float(free[i])), path, first + int(near[i])))

    def run(self, samples: int) -> list[tuple[np.ndarray, float, float]]:
        """Piece ids, log probability and log inclusion probability of up to ``samples``."""
        ids, counts, log_p = self.draws[0]
        found = [(ids, np.concatenate(([0], np.cumsum(counts))), log_p)]
        self._branch(0, log_p, 0, self._gumbel(), samples)
        taken: dict[tuple[int, int], dict[tuple[int, ...], float]] = {}
        while len(found) < samples and self.nodes:
            value, path, unit = heapq.heappop(self.nodes)
            ids, ends, log_p = found[path]
            gone = taken.setdefault((path, unit), {
                tuple(ids[ends[unit]:ends[unit + 1]].tolist()): float(log_p[unit])})
            other, p = self._other(unit, gone)
            gone[other] = p
            left = 1.0 - sum(map(math.exp, gone.values()))
            if left > 1e-6:
                free = float(log_p[:unit].sum()) + math.log(left) + self._gumbel()
                heapq.heappush(self.nodes, (-_below(-value, free), path, unit))
            new_ids, new_counts, new_p = self.draws[len(found)]
            skip = int(new_counts[:unit + 1].sum())
            log_p = np.concatenate((log_p[:unit], [p], new_p[unit + 1:]))
            at = ends[unit] + len(other)
            found.append((np.concatenate((ids[:ends[unit]], np.array(other, np.int32), new_ids[skip:])),
                          np.concatenate((ends[:unit + 1], [at], at + np.cumsum(new_counts[unit + 1:]))),
                          log_p))
            self._branch(len(found) - 1, log_p, unit + 1, -value, samples)
        threshold = -self.nodes[0][0] if self.nodes else -math.inf
        out = []
        for ids, _, log_p in found:
            gap = float(log_p.sum()) - threshold  # the chance is 1 - exp(-exp(gap))
            out.append((ids, float(log_p.sum()), gap if gap < -30 else
                        math.log(-math.expm1(-math.exp(min(gap, 700.0))))))
        return out


def sample_segmentations(vocab: Vocabulary, texts: list[str], seeds: np.ndarray, samples: int):
    """Up to ``samples`` distinct segmentations of each text, in order of perturbed weight."""
    data = [b" " + t.encode() for t in texts]
    ends = np.cumsum([len(d) for d in data])
    joined = np.frombuffer(b"".join(data), np.uint8)
    space, line = joined == 0x20, joined == 0x0A
    begins = (space & ~np.r_[False, space[:-1]]) | line | np.r_[False, line[:-1]]
    begins[np.r_[0, ends[:-1]]] = True
    starts = np.flatnonzero(begins)
    stops = np.r_[starts[1:], len(joined)]
    _, first, unit = np.unique(span_codes(prefix_sums(joined), starts, stops),
                               return_index=True, return_inverse=True)
    sizes = (stops - starts)[first]
    unit_stops = np.cumsum(sizes)
    unit_starts = unit_stops - sizes
    at = np.repeat(starts[first] - unit_starts, sizes) + np.arange(sizes.sum())
    lattice = Lattice(vocab, joined[at], unit_starts, unit_stops)

    text_units = np.searchsorted(starts, np.r_[0, ends])
    count = np.diff(text_units)
    nth = np.arange(len(starts)) - np.repeat(text_units[:-1], count)
    own = np.repeat(mix(seeds), count) + nth.astype(np.uint64)
    starts, stops = unit_starts[unit], unit_stops[unit]
    draws = []
    for s in range(samples):
        ids, counts, log_p = lattice.draw(starts, stops, mix(mix(own) + np.uint64(s + 1)))
        draws.append((ids, np.r_[0, np.cumsum(counts)], counts, log_p))
    for i, seed in enumerate(seeds.tolist()):
        a, b = text_units[i], text_units[i + 1]
        own_draws = [(ids[e[a]:e[b]], counts[a:b], log_p[a:b]) for ids, e, counts, log_p in draws]
        yield _Search(lattice, starts[a:b], stops[a:b], own_draws, seed).run(samples)


_SAMPLE = T.ArrayType(T.StructType([
    T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("log_prob", T.DoubleType()),
    T.StructField("log_inclusion", T.DoubleType())]))


def _encode(model: bytes, sharpness: float, samples: int, names: list[str]):
    def run(batches):
        vocab = _vocabulary(model, sharpness)
        for batch in batches:
            for start, stop in slices(batch["text"], LATTICE_BYTES):
                part = batch.slice(start, stop - start)
                rows = list(sample_segmentations(
                    vocab, [t or "" for t in part["text"].to_pylist()],
                    part["__seed"].to_numpy().view(np.uint64), samples))
                flat = [s for row in rows for s in row]
                ids = np.concatenate([s[0] for s in flat])
                ends = np.cumsum([0, *(len(s[0]) for s in flat)]).astype(np.int32)
                values = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())),
                     pa.array([s[1] for s in flat]), pa.array([s[2] for s in flat])],
                    ["pieces", "log_prob", "log_inclusion"])
                offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                kept = [part[n] for n in names[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(offsets, values)], names)
    return run


def encode_samples(docs: DataFrame, model: bytes | None = None, samples: int = 2,
                   sharpness: float = 1.0, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``segmentations``: up to ``samples`` distinct ways to write each whole ``text`` in pieces.

    They are drawn without replacement from the distribution over all segmentations, by
    adding Gumbel noise to their log weights and searching best-first for the largest
    sums. The noise depends on the row's ``key`` and ``seed`` alone, so a rerun gives the same
    pieces. Each entry has ``pieces`` (ids), ``log_prob`` and ``log_inclusion``, the log
    probability that it would be among the samples, for weighting. :func:`decode` restores the text.

    ``model`` holds a subword vocabulary with byte pieces, by default :func:`default_model`. A text
    with fewer segmentations has all of them. An empty text is one space; a null text has null. A
    column named ``segmentations`` is replaced.
    """
    docs = without(docs, "segmentations", "__seed")
    model = model or default_model()
    schema = T.StructType([*docs.schema.fields, T.StructField("segmentations", _SAMPLE)])
    seeded = docs.withColumn("__seed", F.xxhash64(F.col(f"`{key}`"), F.lit(seed)))
    return seeded.mapInArrow(_encode(model, sharpness, samples, schema.names), schema).withColumn(
        "segmentations", F.when(F.col("text").isNotNull(), F.col("segmentations")))


def decode(vocab: Vocabulary, pieces: np.ndarray) -> str:
    """The text that some pieces stand for."""
    return vocab.decode(pieces)


def decoder(model: bytes | None = None) -> Callable:
    """An Arrow function from columns of piece ids to the texts they stand for.

    Null stays null. No pieces stand for the empty text. Pieces of a text cut inside a character
    have a replacement character there.
    """
    model = model or default_model()

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        whole = pa.array(_vocabulary(model).bytes_of, pa.binary())
        for rows in columns:
            out, ends, start = [], rows.offsets.to_numpy().astype(np.int64), 0
            while start < len(rows):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + DECODED_PIECES, "right")) - 1)
                ids = rows.values.slice(ends[start], ends[stop] - ends[start])
                joined = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(ends[start:stop + 1] - ends[start], pa.int32()), whole.take(ids)), b"")
                out += [text[1:].decode(errors="replace") if valid else None for text, valid in zip(
                    joined.to_pylist(), rows[start:stop].is_valid().to_pylist())]
                start = stop
            yield pa.array(out, pa.string())
    return texts


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Two distinct sampled segmentations of all ``documents``, and a digest of the text that the last
    one stands for."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    last = F.try_element_at("segmentations", F.lit(-1))["pieces"]
    return encode_samples(docs).select(
        "doc_id", "segmentations", F.sha2(decoder()(last), 256).alias("decoded_sha256"))
