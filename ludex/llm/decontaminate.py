"""Benchmark passages in documents, by the q-gram lemma and banded alignment.

A text region within k edits of a passage of n bytes shares at least n + 1 - q * (k + 1) of its q-grams, all on
diagonals that lie within k of each other.  So shared q-grams are counted in overlapping bands of diagonals; bands that
reach the bound are aligned, inside the band only, and kept if the alignment meets the edit budget.

A phrase that many passages share would pair each of its occurrences with all of them.  The bound leaves room to look a
passage up without its most common q-grams.  The bands that this leaves are counted again by shorter q-grams, all of them.

Texts are compared in lower case (A-Z) with single spaces; edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import hashing
from ludex.llm.frames import drop_rows, python_ready

#: Eight bytes, so that a q-gram is one 64-bit number.
Q = 8
#: Bands that share enough q-grams are counted again with these, which leave fewer by chance.
SHORT_Q = 4
#: Shorter passages are too common to be evidence of a leak.
SHORTEST = 4 * Q
#: Bytes of benchmark text that are sent to the executors at a time.
BLOCK_BYTES = 16 << 20
#: A q-gram that more places of the passages share is left out of the look-up where the bound allows it.
COMMON = 32
#: Shared q-grams that are counted at a time.
MOST_SHARED = 1 << 21
_SLOTS = 22


def plain(text: str | None) -> bytes:
    """Lower-case bytes with single spaces."""
    return b"" if text is None else b" ".join(text.encode("utf-8", "surrogatepass").lower().split())


def qgrams(raw: bytes) -> np.ndarray:
    """The q-gram at every offset, without a copy of the text."""
    n = max(0, len(raw) - Q + 1)
    return np.ndarray(shape=(n,), dtype="<u8", buffer=raw if n else b"\0" * Q, strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def aligned_edits(passage: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits between ``passage`` and any part of ``text`` on the diagonals low .. low + width - 1.

    Also returns where that part ends.  Positions outside the text match nothing.
    """
    padded = np.zeros(len(passage) + width, dtype=np.int16) - 1
    a, b = max(0, low), min(len(text), low + len(padded))
    if a < b:
        padded[a - low : b - low] = text[a:b]
    steps = np.arange(width)
    cost = np.zeros(width, dtype=np.int64)
    for j, letter in enumerate(passage):
        new = cost + (padded[j : j + width] != letter)
        np.minimum(new[:-1], cost[1:] + 1, out=new[:-1])
        cost = np.minimum.accumulate(new - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), low + len(passage) + best


class PassageIndex:
    """Sorted q-grams of a block of passages."""

    def __init__(self, items: list[tuple[int, bytes]], edit_rate: float):
        self.items = [(i, raw) for i, raw in items if len(raw) >= SHORTEST]
        lengths = np.array([len(raw) for _, raw in self.items], dtype=np.int64)
        self.budget = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths + 1 - Q * (self.budget + 1)
        grams = [qgrams(raw) for _, raw in self.items]
        values = np.concatenate([np.empty(0, dtype=np.uint64), *grams])
        order = np.argsort(values, kind="stable")
        values = values[order]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        at = np.concatenate([np.empty(0, dtype=np.int64), *[np.arange(len(g)) for g in grams]])[order]
        looked_up = self._without_common(values, item)
        values, self.item, self.at = values[looked_up], item[looked_up], at[looked_up]
        self.left_out = lengths + 1 - Q - np.bincount(self.item, minlength=len(grams))
        self.grams, first, number = np.unique(values, return_index=True, return_inverse=True)
        self.bounds = np.append(first, len(values))
        self.place = number * len(grams) + self.item
        self.known = np.zeros(1 << _SLOTS, dtype=bool)
        self.known[_slot(self.grams)] = True

    def _without_common(self, values: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Marks the q-grams to look up: all but the most common of each passage, so that one at least must be shared."""
        _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
        shared_by = counts[number]
        common = np.flatnonzero(shared_by > COMMON)
        common = common[np.lexsort((-shared_by[common], item[common]))]
        owner = item[common]
        rank = np.arange(len(common)) - np.searchsorted(owner, owner)
        keep = np.ones(len(values), dtype=bool)
        keep[common[rank < self.least[owner] - 1]] = False
        return keep

    def candidates(self, raw: bytes) -> Iterator[tuple[int, int]]:
        """Item number and first diagonal of each band that shares enough q-grams."""
        grams = qgrams(raw)
        where = []
        for a in range(0, len(grams), hashing.SEGMENT):
            where.append(np.flatnonzero(self.known[_slot(grams[a : a + hashing.SEGMENT])]) + a)
        where = np.concatenate([np.empty(0, dtype=np.int64), *where])
        entry = np.minimum(np.searchsorted(self.grams, grams[where]), len(self.grams) - 1)
        hit = self.grams[entry] == grams[where]
        for items, lows in self._bands(where[hit], entry[hit], 0, len(self.items)):
            starts = np.flatnonzero(np.diff(items, prepend=-1))
            for item, near in zip(items[starts].tolist(), np.split(lows, starts[1:])):
                for low in self._close(raw, item, near).tolist():
                    yield item, low

    def _bands(self, where: np.ndarray, entry: np.ndarray, first: int, last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bands of the items ``first`` to ``last`` - 1 that share enough of the q-grams looked up, in order of items."""
        start, end = self.bounds[entry], self.bounds[entry + 1]
        if last - first < len(self.items):
            start, end = (np.searchsorted(self.place, entry * len(self.items) + i) for i in (first, last))
        counts = end - start
        if counts.sum() > MOST_SHARED:
            if last - first > 1:
                middle = (first + last) // 2
                yield from self._bands(where, entry, first, middle)
                yield from self._bands(where, entry, middle, last)
                return
            # An occurrence that starts before the middle of the text ends within this reach of it.
            reach, middle = len(self.items[first][1]) + int(self.budget[first]), (where[0] + where[-1]) // 2
            if where[-1] - where[0] > 4 * reach:
                for part in (where < middle + reach, where >= middle):
                    yield from self._bands(where[part], entry[part], first, last)
                return
        posting = np.repeat(start - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        item = self.item[posting]
        band = (np.repeat(where, counts) - self.at[posting]) // (self.budget[item] + 1)
        span = 2 * (int(np.abs(band).max(initial=0)) + 2)
        key = item * span + band + span // 2
        found, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        item = found // span
        enough = shared >= self.least[item] - self.left_out[item]
        item = item[enough]
        if len(item):
            yield item, (found[enough] % span - span // 2) * (self.budget[item] + 1)

    def _close(self, raw: bytes, item: int, lows: np.ndarray) -> np.ndarray:
        """Those of an item's bands that also share enough of its short q-grams, common ones included."""
        own, text = (np.ndarray(shape=(len(x) - SHORT_Q + 1,), dtype="<u4", buffer=x, strides=(1,)) for x in (self.items[item][1], raw))
        edits = int(self.budget[item])
        width, kept = 2 * (edits + 1), []
        for part in np.array_split(lows, len(lows) * (len(own) + width) // MOST_SHARED + 1):
            near = text.take(part[:, None] + np.arange(len(own) + width - 1), mode="clip")
            shared = np.zeros((len(part), len(own)), dtype=bool)
            for k in range(width):
                shared |= near[:, k : k + len(own)] == own
            kept.append(part[shared.sum(axis=1) >= len(own) - SHORT_Q * edits])
        return np.concatenate(kept)

    def matches(self, raw: bytes) -> list[tuple[int, int, int]]:
        """Item id, edits and end offset of the closest occurrence of each passage near a candidate band."""
        text, out = np.frombuffer(raw, dtype=np.uint8), []
        for item, low in self.candidates(raw):
            item_id, passage = self.items[item]
            width = 2 * int(self.budget[item] + 1)
            a, b = max(0, low), min(len(raw), low + width + len(passage) - 1)
            exact = raw.find(passage, a, b)
            if exact >= 0:
                out.append((item_id, 0, exact + len(passage)))
                continue
            letters, best = np.frombuffer(passage, dtype=np.uint8), None
            for part in raw[a:b].split(b"\n"):  # an occurrence never spans two documents
                edits, end = aligned_edits(letters, text[a : a + len(part)], low - a, width)
                if part and edits <= self.budget[item]:
                    found = (edits, a + max(1, min(end, len(part))))
                    best = min(found, best or found)
                a += len(part) + 1
            if best:
                out.append((item_id, *best))
        return out


def _search(items: list[tuple[int, bytes]], edit_rate: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(items, edit_rate)
        for pdf in batches:
            ids, rows = pdf["doc_id"].to_numpy(), []
            for first, _, raw, begins in hashing.texts_in_runs(t and plain(t).decode("utf-8", "surrogatepass") for t in pdf["text"]):
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for item_id, edits, end in index.matches(raw) if index.items else []:
                    doc = int(np.searchsorted(begins, end - 1, side="right")) - 1
                    found = (edits, int(end - begins[doc]))
                    best[doc, item_id] = min(found, best.get((doc, item_id), found))
                rows += [(ids[first + doc], item, *found) for (doc, item), found in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "end_byte"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """Documents that hold a benchmark passage, with at most ``edit_rate`` edits for each of its bytes.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one row for each
    document and passage found in it: ``doc_id``, ``item_id``, ``edits`` and ``end_byte`` (where the closest occurrence
    ends in the normalised text).  Null and empty texts hold nothing; null passages and those under 32 bytes are not
    searched for.  Rows without an id are left out.  The passages go to the executors in blocks of bounded size.
    """
    texts = python_ready(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
                             ).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        leaks = texts.mapInPandas(_search([(r["item_id"], plain(r["text"])) for r in part], edit_rate),
                                  "doc_id long, item_id long, edits int, end_byte long")
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "end_byte")).alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; same columns, clean rows unchanged."""
    return drop_rows(docs, benchmark_leaks(docs, benchmark, edit_rate))
