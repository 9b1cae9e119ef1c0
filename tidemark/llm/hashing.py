"""Hashes of all words, lines and word n-grams of many texts at once, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# ASCII letters in lower case and digits; every other ASCII character separates words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a finaliser of xor-shifts and products)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 21), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """All words of some texts: byte ranges in ``data``, the text each belongs to, and its hash."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray
    sums: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of ``data``."""
        return range_hashes(self.sums, start, end)


def prefix_sums(data: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Running sums that hash any byte range; other ``values`` of the 256 bytes give other hashes."""
    power, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64) + np.uint64(1) if values is None else values[data]
    np.cumsum(terms * power[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, inverse = powers(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def find_words(texts: list[bytes], fold: bool = False) -> Words:
    """Words of UTF-8 texts, split at ASCII white space.

    With ``fold``, ASCII punctuation separates words too, and A-Z count as a-z.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = (_PUNCTUATION if fold else _BLANK)[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    sums = prefix_sums(_FOLDED[data] if fold else data)
    text = np.searchsorted(bounds, start, "right") - 1
    return Words(data, bounds, start, end, text, range_hashes(sums, start, end), sums)


def ngram_keys(words: Words, n: int, offsets: tuple[int, ...] | None = None,
               at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start words and hashes of the ``n``-word windows that lie within one text.

    ``offsets`` names the words of a window that count; by default all do. ``at`` limits the
    start words looked at.
    """
    offsets = range(n) if offsets is None else offsets
    if at is None:
        # Windows begin at every word, so their k-th words are one slice.
        count = max(0, len(words.key) - n + 1)
        key = np.zeros(count, np.uint64)
        for k in offsets:
            key *= np.uint64(_BASE)
            key += words.key[k:k + count]
        first = np.flatnonzero(words.text[:count] == words.text[n - 1:n - 1 + count])
        return first, mix(key[first])
    first = at[at + n <= len(words.key)]
    first = first[words.text[first] == words.text[first + n - 1]]
    key = np.zeros(len(first), np.uint64)
    for k in offsets:
        key = key * np.uint64(_BASE) + words.key[first + k]
    return first, mix(key)
