"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwork.llm.common import literal_table, read, without
from siftwork.llm.words import slices

#: Bytes that the network reads in one go; a text is cut into such segments.
SEGMENT = 64
#: Segments read side by side.
BATCH = 8192
UNKNOWN = "und"


class Gru:
    """Gated recurrent units that read the columns of a (steps, batch) array of bytes.

    Arrays hold features in rows and the batch in columns. Gates are update, reset and
    candidate, in that order.
    """

    def __init__(self, hidden: int, labels: int, rng: np.random.Generator):
        scale = hidden ** -0.5
        self.hidden = hidden
        self.weights = [a.astype(np.float32) for a in (
            rng.standard_normal((3 * hidden, 256)) * 0.3,
            rng.standard_normal((3 * hidden, hidden)) * scale,
            rng.standard_normal((labels, hidden)) * scale)]

    def _step(self, symbols: np.ndarray, h: np.ndarray):
        n, (byte, own, _) = self.hidden, self.weights
        x, u = np.take(byte, symbols, axis=1), own @ h
        gates = 0.5 * np.tanh(0.5 * (x[:2 * n] + u[:2 * n])) + 0.5
        new = np.tanh(x[2 * n:] + gates[n:] * u[2 * n:])
        return gates, u[2 * n:], new, new + gates[:n] * (h - new)

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """What each step adds to the labels' scores: (steps, labels, batch)."""
        h = np.zeros((self.hidden, symbols.shape[1]), np.float32)
        out = np.empty((len(symbols), len(self.weights[2]), symbols.shape[1]), np.float32)
        for t, row in enumerate(symbols):
            *_, h = self._step(row, h)
            np.matmul(self.weights[2], h, out=out[t])
        return out

    def remember(self, symbols: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Every step's state before, gates, inner values and state after."""
        h, kept = np.zeros((self.hidden, symbols.shape[1]), self.weights[0].dtype), []
        for row in symbols:
            kept.append((h, *self._step(row, h)))
            h = kept[-1][-1]
        return kept

    def gradients(self, symbols: np.ndarray, kept: list[tuple[np.ndarray, ...]],
                  d_scores: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, from the gradients of the scores to those of the weights."""
        byte, own, top = (np.zeros_like(w) for w in self.weights)
        n, back, inputs = self.hidden, np.zeros_like(kept[0][0]), []
        for t in range(len(symbols) - 1, -1, -1):
            before, gates, u, new, after = kept[t]
            top += d_scores[t] @ after.T
            back = back + self.weights[2].T @ d_scores[t]
            update, reset = gates[:n], gates[n:]
            d_new = back * (1 - update) * (1 - new * new)
            d_gates = np.concatenate((back * (before - new), d_new * u)) * gates * (1 - gates)
            into = np.concatenate((d_gates, d_new * reset))
            own += into @ before.T
            inputs.append(np.concatenate((d_gates, d_new)))
            back = back * update + self.weights[1].T @ into
        read = symbols[::-1].ravel()
        for row, d in zip(byte, np.concatenate(inputs, axis=1)):
            row += np.bincount(read, weights=d, minlength=256)
        return [byte, own, top]


class LanguageModel:
    """Labels every byte of a text by what stands before and after it."""

    def __init__(self, languages: list[str], hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = (Gru(hidden, len(languages), rng) for _ in range(2))

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Of each label at each step: (steps, labels, batch)."""
        return self._softmax(self.forward.scores(symbols) + self.backward.scores(symbols[::-1])[::-1])

    def train(self, symbols: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256,
              rate: float = 0.01, seed: int = 1) -> None:
        """Fit to segments (steps, count) that each have one label, by Adam."""
        rng = np.random.default_rng(seed)
        nets = (self.forward, self.backward)
        moments = [[(np.zeros_like(w), np.zeros_like(w)) for w in net.weights] for net in nets]
        for step in range(1, steps + 1):
            at = rng.integers(0, symbols.shape[1], batch)
            part = symbols[:, at]
            views = part, part[::-1]
            kept = [net.remember(view) for net, view in zip(nets, views)]
            ahead, behind = (np.stack([net.weights[2] @ k[-1] for k in states])
                             for net, states in zip(nets, kept))
            off = self._softmax(ahead + behind[::-1])
            off[:, labels[at], np.arange(batch)] -= 1
            off /= off.shape[0] * batch
            slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for net, view, states, d, moment in zip(nets, views, kept, (off, off[::-1]), moments):
                for i, g in enumerate(net.gradients(view, states, d)):
                    mean, square = moment[i]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    net.weights[i] -= slow * (mean / (1 - 0.9 ** step)) / (
                        np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def _segments(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of each segment of some joined texts."""
    counts = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + nth * SEGMENT
    return start, np.minimum(SEGMENT, sizes[text] - nth * SEGMENT), text


def _read(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of the segments in columns, filled up with spaces."""
    steps = np.arange(SEGMENT)[:, None]
    rows = data[np.minimum(start + steps, len(data) - 1)]
    rows[steps >= length] = 0x20
    return rows


def fit(labelled: DataFrame, rows: int = 4000, hidden: int = 8, steps: int = 300,
        seed: int = 0) -> LanguageModel:
    """Train on ``text`` and ``lang`` of at most about ``rows`` rows, as many of each language.

    Texts are picked by a hash, and copies count once. Null or empty texts and null languages teach
    nothing. At most 32 segments are drawn from each text, and only those leave the workers.
    """
    known = labelled.where("lang is not null and length(text) > 0").select(
        "lang", F.xxhash64("text").alias("hash"), F.encode("text", "UTF-8").alias("bytes"))
    counts = known.select("lang", "hash").distinct().groupBy("lang").count().collect()  # a row per language
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([UNKNOWN], 1, seed)
    share = -(-rows // len(languages))
    every = literal_table(known.sparkSession, (
        {"lang": r["lang"], "every": max(1, r["count"] // share)} for r in counts), "lang string, every bigint")
    starts = F.transform(
        F.sequence(F.lit(1), F.least(F.lit(32), F.ceil(F.length("bytes") / SEGMENT)).cast("int")),
        lambda i: F.pmod(F.xxhash64("hash", i, F.lit(seed)),
                         F.greatest(F.lit(1), F.length("bytes") - SEGMENT + 1)).cast("int") + 1)
    segments = F.transform(starts, lambda at: F.substring("bytes", at, F.lit(SEGMENT)))
    picked = (known.join(every, "lang").where(F.pmod("hash", "every") == 0)
              .select("lang", "hash", segments.alias("segments")).dropDuplicates(["lang", "hash"])
              .orderBy("lang", "hash").select("lang", F.explode("segments").alias("segment")).toArrow())
    read_bytes = picked["segment"].to_pylist()
    symbols = np.frombuffer(b"".join(s.ljust(SEGMENT) for s in read_bytes), np.uint8).reshape(-1, SEGMENT)
    model = LanguageModel(languages, hidden, seed)
    model.train(np.ascontiguousarray(symbols.T), np.array([languages.index(v) for v in picked["lang"].to_pylist()]), steps)
    return model


def _predict(model: LanguageModel, names: list[str]):
    def run(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                texts = pc.fill_null(part["text"].cast(pa.binary()), b"")
                sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
                data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
                total = np.zeros((len(sizes), len(model.languages)))
                begin, length, text = _segments(data, sizes)
                for at in range(0, len(begin), BATCH):
                    cut = slice(at, at + BATCH)
                    p = model.probabilities(_read(data, begin[cut], length[cut]))
                    p *= (np.arange(SEGMENT)[:, None] < length[cut])[:, None, :]
                    np.add.at(total, text[cut], p.sum(axis=0).T)
                total /= np.maximum(sizes, 1)[:, None]
                best = total.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([model.languages[b] for b in best], pa.string()),
                     pa.array(np.minimum(total[np.arange(len(best)), best], 1.0))], names)
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (mean probability over all bytes) to ``docs``.

    Only ``text`` is read, from beginning to end. Texts that are null or have no letter get
    ``und`` and 0. Input columns named like the new ones are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    return docs.mapInArrow(_predict(model, schema.names), schema).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of all ``documents``, by a model that learns from three quarters of them."""
    docs = read(spark, base, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
