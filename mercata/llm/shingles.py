"""Hashed word shingles of many texts at once, in numpy.

Words are runs of bytes other than space and the five control characters from tab
to carriage return; A to Z count as a to z. A shingle is a sequence of words.
Equal shingles have equal 64-bit hashes; different ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_rng = np.random.default_rng(5)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=U)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=U) | U(1)  # factors of a shingle's first, second, ... word
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits, in place; different numbers stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> U(shift)
        x *= U(factor)
    x ^= x >> U(31)
    return x


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def __init__(self):
        self.up = self.down = np.ones(1, U)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(n, base, U)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data``, and the number of words before each of ``bounds``."""
    n = len(data)
    word = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=word[1:-1])
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    first[edges] = word[edges + 1]
    last[edges - 1] = word[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers.to(n + 1)
    sums = np.zeros(n + 1, U)
    np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, bounds)


def shingles(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): shingles of text i are hashes[bounds[i]:bounds[i + 1]], in order, with repeats.

    A text with fewer than ``width`` words has its whole sequence as one shingle;
    a null text, or one without words, has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(r) for r in raw], out=ends[1:])
    words, at = _words(np.frombuffer(b"".join(raw), np.uint8), ends)
    counts = np.diff(at)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(made, out=bounds[1:])
    total = int(bounds[-1])
    first = np.arange(total) + np.repeat(at[:-1] - bounds[:-1], made)  # first word of each shingle
    size = np.repeat(np.minimum(counts, width), made)
    words = np.concatenate([words, np.zeros(width, U)])
    hashes = size.astype(U)
    for i in range(width):
        hashes += np.where(i < size, words[first + i] * _PLACE[i], U(0))
    return mix(hashes), bounds


def sets(texts: list[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, bounds = shingles(texts, width)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[a:b])


class Permutations:
    """Universal hash functions over shingles; each picks the shingle that it puts first."""

    def __init__(self, count: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 63, count, dtype=U) * U(2) + U(1)
        self.terms = rng.integers(0, 1 << 63, count, dtype=U)

    def minima(self, hashes: np.ndarray, bounds: np.ndarray, block: int = 1 << 15) -> np.ndarray:
        """Smallest value of each function over each text: texts by functions; the largest number for no shingles."""
        out = np.full((len(bounds) - 1, len(self.factors)), np.iinfo(U).max, U)
        full = np.flatnonzero(np.diff(bounds))
        starts = bounds[full]
        # Blocks that stay in the processor's cache; a text in several blocks takes the least of them.
        for lo in range(0, len(hashes), block):
            part = hashes[lo:lo + block]
            a, b = np.searchsorted(starts, lo, "right") - 1, np.searchsorted(starts, lo + len(part))
            cuts, rows = np.maximum(starts[a:b] - lo, 0), full[a:b]
            values = np.empty_like(part)
            least = np.empty((len(self.factors), len(rows)), U)
            for i, (factor, term) in enumerate(zip(self.factors, self.terms)):
                np.multiply(part, factor, out=values)
                np.add(values, term, out=values)
                np.minimum.reduceat(values, cuts, out=least[i])
            out[rows] = np.minimum(out[rows], least.T)
        return out


def by_size(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 500_000) -> Iterator[dict[str, list]]:
    """The rows of ``batches`` as lists by column, in runs whose texts have about ``limit`` characters at most."""
    for batch in batches:
        lengths = np.append(0, np.cumsum(pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy(zero_copy_only=False) + 1))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(lengths, lengths[at] + limit, "right")) - 1)
            yield {n: batch.column(n).slice(at, to - at).to_pylist() for n in batch.schema.names}
            at = to
