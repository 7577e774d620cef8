"""Weighted fuzzy title score (0-100), a small per-row helper.

The score follows the common "weighted ratio" recipe: normalise both strings
(ASCII only, lower case, punctuation to spaces, trimmed); take the plain
ratio 2*LCS/(len a + len b); when the lengths differ by less than 1.5x also
try token-sorted and token-set forms scaled by 0.95, otherwise try
best-window (partial) forms scaled by 0.9 (0.6 beyond 8x), the token ones also
by 0.95; round the best to an integer.

``TitleIndex.best`` resolves one query against a whole title list exactly: a
cheap vectorised upper bound orders the titles and scoring stops once no
remaining title can reach the best score found, so no candidate limit applies.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np

_NON_WORD = re.compile(r"(?ui)\W")
_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789_ "
_INDEX = {c: i for i, c in enumerate(_ALPHABET)}


def normalise(s: str) -> str:
    """ASCII only, non-word characters to spaces, lower case, trimmed."""
    s = "".join(ch for ch in s if ord(ch) < 128)
    return _NON_WORD.sub(" ", s).lower().strip()


def _round(x: float) -> int:
    return int(round(x))


def lcs(a: str, b: str) -> int:
    """Length of the longest common subsequence."""
    if len(a) < len(b):
        a, b = b, a
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, bj in enumerate(b):
            cur.append(prev[j] + 1 if ch == bj else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> int:
    if not a and not b:
        return 0
    return _round(100.0 * 2 * lcs(a, b) / (len(a) + len(b)))


def partial_ratio(a: str, b: str) -> int:
    if not a or not b:
        return 0
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    best = 0.0
    for i, j, _n in SequenceMatcher(None, short, long_, autojunk=False).get_matching_blocks():
        start = max(0, j - i)
        window = long_[start : start + len(short)]
        r = 2.0 * lcs(short, window) / (len(short) + len(window)) if window else 0.0
        if r > 0.995:
            return 100
        best = max(best, r)
    return _round(100.0 * best)


def _sorted_tokens(s: str) -> str:
    return " ".join(sorted(s.split()))


def _set_parts(a: str, b: str) -> tuple[str, str, str]:
    ta, tb = set(a.split()), set(b.split())
    inter = " ".join(sorted(ta & tb))
    t1 = (inter + " " + " ".join(sorted(ta - tb))).strip()
    t2 = (inter + " " + " ".join(sorted(tb - ta))).strip()
    return inter, t1, t2


def _token_set(a: str, b: str, scorer) -> int:
    inter, t1, t2 = _set_parts(a, b)
    return max(scorer(inter, t1), scorer(inter, t2), scorer(t1, t2))


def weighted_ratio(a_raw: str, b_raw: str) -> int:
    """Weighted fuzzy score of two raw titles, 0 when either normalises to ''."""
    a, b = normalise(a_raw), normalise(b_raw)
    return weighted_ratio_normalised(a, b)


def weighted_ratio_normalised(a: str, b: str) -> int:
    if not a or not b:
        return 0
    base = ratio(a, b)
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        tsor = ratio(_sorted_tokens(a), _sorted_tokens(b)) * 0.95
        tser = _token_set(a, b, ratio) * 0.95
        return _round(max(base, tsor, tser))
    scale = 0.6 if length_ratio > 8 else 0.9
    partial = partial_ratio(a, b) * scale
    ptsor = partial_ratio(_sorted_tokens(a), _sorted_tokens(b)) * 0.95 * scale
    ptser = _token_set(a, b, partial_ratio) * 0.95 * scale
    return _round(max(base, partial, ptsor, ptser))


def char_counts(strings: list[str]) -> np.ndarray:
    """Counts of each normalised-alphabet character per string."""
    out = np.zeros((len(strings), len(_ALPHABET)), dtype=np.int32)
    for row, s in enumerate(strings):
        for ch in s:
            out[row, _INDEX.get(ch, len(_ALPHABET) - 1)] += 1
    return out


def _unique_sorted(s: str) -> str:
    return " ".join(sorted(set(s.split())))


class _Forms:
    """Character counts and lengths of one normalised form of many strings."""

    def __init__(self, strings: list[str]):
        self.counts = char_counts(strings)
        self.lengths = np.array([len(x) for x in strings], dtype=np.float64)

    def overlap(self, q: str) -> np.ndarray:
        return np.minimum(self.counts, char_counts([q])[0]).sum(axis=1).astype(np.float64)


def _full_bound(ov: np.ndarray, lq: float, lt: np.ndarray) -> np.ndarray:
    # ratio = 2 LCS / (la + lb) and LCS <= character overlap.
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(lq + lt > 0, 200.0 * ov / (lq + lt), 0.0)


def _partial_bound(ov: np.ndarray, lq: float, lt: np.ndarray) -> np.ndarray:
    # A window w of the longer string scores 2 LCS / (ls + |w|) with
    # LCS <= min(ov, |w|), which is at most 2 ov / (ls + ov).
    short = np.minimum(lq, lt)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(short + ov > 0, 200.0 * ov / (short + ov), 0.0)


class TitleIndex:
    """Normalised catalog titles with the arrays the upper bound needs."""

    def __init__(self, titles: list[str]):
        self.titles = titles
        self.norm = [normalise(t) for t in titles]
        self.plain = _Forms(self.norm)
        self.sorted = _Forms([_sorted_tokens(x) for x in self.norm])
        self.unique = _Forms([_unique_sorted(x) for x in self.norm])
        self.tokens: dict[str, list[int]] = {}
        for i, x in enumerate(self.norm):
            for tok in set(x.split()):
                self.tokens.setdefault(tok, []).append(i)

    def upper_bounds(self, q: str) -> np.ndarray:
        """An upper bound of the weighted score of ``q`` against every title."""
        n = len(self.titles)
        if not q:
            return np.zeros(n)
        qs, qu = _sorted_tokens(q), _unique_sorted(q)
        lq = float(len(q))
        lt = self.plain.lengths
        ov_p, ov_s, ov_u = self.plain.overlap(q), self.sorted.overlap(qs), self.unique.overlap(qu)
        shared = np.zeros(n, dtype=bool)
        for tok in set(q.split()):
            for i in self.tokens.get(tok, ()):
                shared[i] = True
        base = _full_bound(ov_p, lq, lt)
        close = np.maximum.reduce([
            base,
            0.95 * _full_bound(ov_s, float(len(qs)), self.sorted.lengths),
            0.95 * np.where(shared, 100.0, _full_bound(ov_u, float(len(qu)), self.unique.lengths)),
        ])
        with np.errstate(divide="ignore", invalid="ignore"):
            length_ratio = np.where(np.minimum(lq, lt) > 0, np.maximum(lq, lt) / np.minimum(lq, lt), np.inf)
        scale = np.where(length_ratio > 8, 0.6, 0.9)
        far = np.maximum.reduce([
            base,
            scale * _partial_bound(ov_p, lq, lt),
            0.95 * scale * _partial_bound(ov_s, float(len(qs)), self.sorted.lengths),
            0.95 * scale * np.where(shared, 100.0, _partial_bound(ov_u, float(len(qu)), self.unique.lengths)),
        ])
        ub = np.where(length_ratio < 1.5, close, far)
        ub = np.where(lt > 0, ub, 0.0)
        return np.ceil(np.minimum(ub, 100.0) + 1e-9)

    def best(self, query: str) -> tuple[int, int]:
        """(index of the best title, its score); ties go to the lowest index."""
        q = normalise(query)
        n = len(self.titles)
        if n == 0:
            return -1, 0
        ub = self.upper_bounds(q)
        order = np.lexsort((np.arange(n), -ub))
        best_i, best_s = int(order[0]), -1
        for i in order:
            if ub[i] < best_s:
                break
            s = weighted_ratio_normalised(q, self.norm[i])
            if s > best_s or (s == best_s and i < best_i):
                best_i, best_s = int(i), s
        return best_i, max(best_s, 0)
