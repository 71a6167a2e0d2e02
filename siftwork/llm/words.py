"""Words and word shingles of whole batches of texts as 64-bit codes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text coded at once, unless a single text is longer.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = pow(_BASE, -1, 1 << 64)


def _power(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the bytes of ``data`` from which :func:`span_codes` codes any span."""
    sums = np.cumsum(_VALUE[data] * _power(_BASE, len(data)), dtype=np.uint64)
    return np.r_[np.uint64(0), sums]


def span_codes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Codes of byte spans; equal bytes have equal codes, wherever they stand."""
    return mix((sums[stops] - sums[starts]) * _power(_UNBASE, len(sums))[starts])


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the position of each text's first word (and the end), and the words'
    first and last byte in the joined texts.

    Words are runs of anything but ASCII white space; ``lower`` folds A-Z. Equal words
    have equal codes; different ones collide with the chance of a 64-bit hash.
    """
    binary = texts.cast(pa.binary()).fill_null(b"")
    sizes = pc.binary_length(binary).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(binary.to_pylist()), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(sizes) + 1, np.int64), np.empty((2, 0), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text ends here
    edge[ends] = True
    edge[0] = True
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    starts = np.flatnonzero(after & (~before | edge))
    stops = np.flatnonzero(before & (~after | edge))
    codes = span_codes(prefix_sums(_LOWER[data] if lower else data), starts, stops)
    return codes, np.searchsorted(starts, np.r_[0, ends]), np.stack((starts, stops))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words."""
    total = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + codes[i:i + len(total)]
    return mix(total)


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """Distinct runs of ``width`` words, sorted; a shorter text is one run."""
    if not len(codes):
        return codes
    return np.unique(window_codes(codes, min(width, len(codes))) + np.uint64(len(codes) < width))
