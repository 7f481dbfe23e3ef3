"""Suffix arrays by induced sorting, and the lengths of prefixes that neighbours share.

The scans of induced sorting place suffixes one after another. Here a scan takes
as many neighbouring entries at once as do not depend on each other: up to the
first place that one of them fills. The recursion ends at a text whose symbols
are mostly different, which is sorted directly.
"""

from __future__ import annotations

import numpy as np

from mercata.llm.shingles import U, mix

_FACTOR = 0x9E3779B97F4A7C15
FEW_USES = 4  # uses of the average symbol below which the scans would take tiny steps, and suffixes soon differ

_NUMBERS = np.arange(1 << 16)


def _places(symbols: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, places): an order that groups equal ``symbols``, and the places that they fill in it, from ``free`` on."""
    order = symbols.argsort(kind="stable")
    ordered = symbols.take(order)
    numbers = _NUMBERS[:len(order)] if len(order) <= len(_NUMBERS) else np.arange(len(order))
    first = numbers.copy()
    first[1:] *= ordered[1:] != ordered[:-1]
    places = free.take(ordered)
    places += numbers
    places -= np.maximum.accumulate(first)
    free[ordered] = places + 1  # of equal symbols the last, which is the furthest, holds
    return order, places


def _scan(found: np.ndarray, text: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Place the predecessors that ``wanted`` marks of all suffixes in ``found``, from its start to its end.

    ``free`` has the next free place for each symbol. Predecessors land behind
    the suffix that they come from.
    """
    wanted = np.concatenate([[False], wanted[:-1], [False]])  # by the suffix itself; -1 stands for none
    at, step, size = 0, 1 << 10, len(found)
    while at < size:
        entries = found[at:at + step]
        where = wanted[entries].nonzero()[0]
        done = len(entries)
        if len(where):
            before = entries.take(where)
            before -= 1
            symbols = text.take(before)
            if (nearest := int(free.take(symbols).min()) - at) < done:  # what lies from there on is not known yet
                done = nearest
                keep = int(where.searchsorted(done))
                before, symbols = before[:keep], symbols[:keep]
            order, places = _places(symbols, free)
            found[places] = before.take(order)
        at += done
        step = min(1 << 16, max(64, 2 * done))


def _induce(text: np.ndarray, falling: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the ``lowest`` ones (that rise after a fall) in order."""
    size = len(text)
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    found = np.full(size, -1, np.int64)
    symbols = text[lowest]
    held = np.bincount(symbols, minlength=len(counts))
    order, places = _places(symbols, ends - held)
    found[places] = lowest[order]
    _scan(found, text, falling, ends - counts)
    found[~falling[found] & (found >= 0)] = -1
    found[0] = size - 1
    _scan(found[::-1], text, ~falling, size - ends)
    return found


def _doubled(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, sorted by their first symbol, then the first 2, 4, 8, ... until all differ."""
    size, known = len(text), 1
    rank = text.astype(np.int64)
    factor = max(size, int(text.max()) + 1) + 1
    while True:
        key = rank * factor
        key[:-known] += rank[known:] + 1
        order = key.argsort(kind="stable")
        ordered = key[order]
        names = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if names[-1] == size - 1:
            return order
        rank[order] = names
        known *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in their order. Its last symbol must be 0 and the only 0."""
    size = len(text)
    if size == 1:
        return np.zeros(1, np.int64)
    if size < FEW_USES * (int(text.max()) + 1):
        return _doubled(text)
    if text.max() < 1 << 16:
        text = text.astype(np.uint16)  # numpy sorts these in linear time
    change = np.sign(text[1:].astype(np.int64) - text[:-1])
    turns = np.flatnonzero(change)
    falling = np.append(change[turns[np.searchsorted(turns, np.arange(size - 1))]] < 0, False)
    lowest = np.flatnonzero(~falling[1:] & falling[:-1]) + 1
    ordered = _induce(text, falling, lowest)
    marked = np.zeros(size, bool)
    marked[lowest] = True
    ordered = ordered[marked[ordered]]
    # Equal substrings between lowest suffixes get equal names.
    ends = np.append(lowest[1:], size - 1) + 1
    powers = np.full(int((ends - lowest).max()) + 1, _FACTOR, U)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    lengths = ends - lowest
    offsets = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    symbols = mix(text[np.repeat(lowest, lengths) + inside].astype(U) + U(1))
    hashes = np.add.reduceat(symbols * powers[inside], offsets) + lengths.astype(U)
    number = np.zeros(size, np.int64)
    number[lowest] = np.arange(len(lowest))
    hashes = hashes[number[ordered]]
    names = np.concatenate([[0], np.cumsum(hashes[1:] != hashes[:-1])])
    if names[-1] + 1 < len(lowest):
        reduced = np.empty(len(lowest), np.int64)
        reduced[number[ordered]] = names
        ordered = lowest[suffix_array(reduced)]
    return _induce(text, falling, ordered)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix of ``data`` shares with the one before it in ``order``, by its start.

    Where the bytes before both suffixes agree, the length is one less than that
    of the suffix one byte earlier; only the others are compared.
    """
    size = len(data)
    previous = np.full(size, -1, np.int64)
    previous[order[1:]] = order[:-1]
    starts = np.flatnonzero(previous >= 0)
    new = (starts == 0) | (previous[starts] == 0)
    new |= (data[starts - 1] != data[previous[starts] - 1]) | (previous[starts - 1] != previous[starts] - 1)
    at = starts[new]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(U).ravel()
    length = np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    while len(open_):
        a, b = at[open_] + length[open_], previous[at[open_]] + length[open_]
        inside = np.maximum(a, b) + 8 <= size
        same = np.zeros(len(open_), bool)
        same[inside] = words[a[inside]] == words[b[inside]]
        length[open_[same]] += 8
        open_ = open_[same]
    open_ = np.arange(len(at))
    for _ in range(8):
        a, b = at[open_] + length[open_], previous[at[open_]] + length[open_]
        inside = np.maximum(a, b) < size
        open_ = open_[inside][data[a[inside]] == data[b[inside]]]
        length[open_] += 1
    ends = np.zeros(size, np.int64)  # where the shared prefix ends; it stays there until the next compared suffix
    ends[at] = at + length
    last = np.zeros(size, np.int64)
    last[at] = at
    return np.maximum(0, ends[np.maximum.accumulate(last)] - np.arange(size))
