"""Words and word-sequence hashes of whole texts, vectorised inside Python tasks.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  Word hashes are polynomials over the bytes
modulo 2**64 with random byte values, finished by a bit mixer; sequence hashes are polynomials over the word
hashes.  Texts are handled in segments, so that working memory is a small multiple of one text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no new collisions)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_VALUE = seeds(256, 1)
_VALUE[_SPACE] = 0
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SEGMENT + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) > 4 * SEGMENT:
            return known
        _POWERS[base] = known
    return known


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + SEGMENT, side="right")))
        b = ends[j - 1]
        local = starts[i:j] - a
        values = _VALUE[data[a:b]] * powers(_BASE, b - a)[: b - a]
        out[i:j] = np.add.reduceat(values, local) * powers(_INVERSE, b - a)[local]
        i = j
    return mix(out)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mix(out)


def texts_in_runs(texts: Iterable[str | None], most: int = 4 * SEGMENT) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Join neighbouring texts into byte runs of about ``most`` bytes; a longer text is a run of its own.

    Yields the first and last-plus-one index, the bytes (texts separated by a newline) and each text's start.
    """
    first, held, at, begins = 0, [], 0, []
    i = -1
    for i, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and at + len(raw) > most:
            yield first, i, b"\n".join(held), np.array(begins, dtype=np.int64)
            first, held, at, begins = i, [], 0, []
        held.append(raw)
        begins.append(at)
        at += len(raw) + 1
    if held:
        yield first, i + 1, b"\n".join(held), np.array(begins, dtype=np.int64)


def word_hashes(texts: Iterable[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; an empty array for a null or blank text."""
    for _, _, raw, begins in texts_in_runs(texts):
        data = np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)
        starts, ends = split_words(data)
        hashes = hash_words(data, starts, ends)
        cuts = np.append(np.searchsorted(starts, begins), len(starts))
        for k in range(len(begins)):
            yield hashes[cuts[k] : cuts[k + 1]]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; a shorter text counts as one shingle."""
    if not len(words):
        return words
    return np.unique(hash_windows(words, min(size, len(words))))
