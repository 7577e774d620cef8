"""Toxicity scores from a bidirectional gated recurrent network over word and character inputs.

Each word enters as the label evidence (smoothed log-odds) of the word itself and the strongest evidence among its
character runs, so unseen forms of a known stem still count.  A small GRU reads every 32-word window in both
directions, attention pools its states into one score, and a document scores as its highest window.  Windows overlap by
half and cover the whole text.

The network is trained in NumPy on a bounded sample of labelled documents.  The evidence that a training document
sees comes from the other half of the sample, as it will for new documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import hashing
from ludex.llm.frames import drop_rows, python_ready

WINDOW, STRIDE = 32, 16
HIDDEN = 6
SLOTS = 20
GRAMS = (4, 6)
INPUTS = 1 + len(GRAMS)
#: The score from which a text counts as toxic.
LIMIT = 0.3
_BLANKS = bytes(0x20 if b in b" \t\n\x0b\x0c\r" else b for b in range(256))


def _slots(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)).astype(np.int32)


class Words:
    """The words of a run of texts: table slots of each word and of the character runs inside it."""

    def __init__(self, raw: bytes, begins: np.ndarray):
        text = b" " + raw.translate(_BLANKS) + b" " * 8
        data = np.frombuffer(text, dtype=np.uint8)
        starts, ends = hashing.split_words(data)
        cuts = np.searchsorted(starts, begins + 1)
        self.first, self.count = cuts, np.diff(np.append(cuts, len(starts)))
        self.word = _slots(hashing.hash_words(data, starts, ends))
        self.grams = []
        if not len(starts):
            return
        self.segments = starts - starts[0]
        stop = ends[-1]
        limit = np.repeat(ends, np.diff(np.append(starts - 1, stop)))
        at = np.arange(starts[0] - 1, stop)
        eight = np.ndarray(shape=(len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))[starts[0] - 1 : stop]
        for n in GRAMS:
            slots = _slots((eight & np.uint64((1 << 8 * n) - 1)) + np.uint64(n))
            slots[at + n - 1 > limit] = 0  # slot 0 is kept free of evidence
            self.grams.append(slots)

    def inputs(self, tables: np.ndarray) -> np.ndarray:
        """Evidence of every word, and a last row of zeros for places without a word."""
        out = np.zeros((len(self.word) + 1, INPUTS), dtype=np.float32)
        if len(self.word):
            out[:-1, 0] = tables[0][self.word]
            for k, slots in enumerate(self.grams, 1):
                out[:-1, k] = np.maximum.reduceat(tables[k][slots], self.segments)
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Text number of each window, and the word at each of its places (the number of words where there is none)."""
        many = np.where(self.count > 0, np.maximum(1, -(-(self.count - STRIDE) // STRIDE)), 0)
        doc = np.repeat(np.arange(len(many)), many)
        order = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
        place = order[:, None] * STRIDE + np.arange(WINDOW)
        return doc, np.where(place < self.count[doc][:, None], place + self.first[doc][:, None], len(self.word))


def runs(texts) -> Iterator[tuple[int, Words]]:
    lowered = (t if t is None else t.lower() for t in texts)
    for first, _, raw, begins in hashing.texts_in_runs(lowered, hashing.SEGMENT):
        yield first, Words(raw, begins)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two GRUs, attention pooling and a logistic output, with gradients."""

    def __init__(self, seed: int = 0):
        r, h = np.random.default_rng(seed), HIDDEN
        draw = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"out": draw(2 * h), "bias": np.zeros(1, np.float32), "look": draw(2 * h)}
        for side in "fb":
            self.p |= {f"W{side}": draw(INPUTS, 3 * h), f"U{side}": draw(h, 3 * h), f"b{side}": np.zeros(3 * h, np.float32)}

    def _read(self, side: str, gates: np.ndarray, place: np.ndarray, keep: list | None) -> np.ndarray:
        h, u = HIDDEN, self.p[f"U{side}"]
        state = np.zeros((len(place), h), dtype=gates.dtype)
        states = np.empty((WINDOW, len(place), h), dtype=gates.dtype)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x, s = gates[place[:, t]], state @ u
            zr = _sigmoid(x[:, : 2 * h] + s[:, : 2 * h])
            new = np.tanh(x[:, 2 * h :] + zr[:, h:] * s[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, zr, new, s[:, 2 * h :]))
            state = new + zr[:, :h] * (state - new)
            states[t] = state
        return states

    def forward(self, inputs: np.ndarray, place: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window."""
        states = []
        for side in "fb":
            held = None if keep is None else keep.setdefault(side, [])
            states.append(self._read(side, inputs @ self.p[f"W{side}"] + self.p[f"b{side}"], place, held))
        states = np.concatenate(states, axis=2)
        look = np.where(place.T < len(inputs) - 1, states @ self.p["look"], -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, inputs: np.ndarray, place: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        keep: dict = {}
        error = ((_sigmoid(self.forward(inputs, place, keep)) - labels) / len(labels)).astype(inputs.dtype)
        states, weight, pooled, h = keep["states"], keep["weight"], keep["pooled"], HIDDEN
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_look = weight * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
        grad["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        for k, side in enumerate("fb"):
            u, carry = self.p[f"U{side}"], np.zeros((len(place), h), dtype=inputs.dtype)
            gw, gu, gb = (np.zeros_like(self.p[f"{x}{side}"]) for x in "WUb")
            for t, before, zr, new, s in reversed(keep[side]):
                d = d_states[t][:, k * h : (k + 1) * h] + carry
                z, r = zr[:, :h], zr[:, h:]
                d_new = d * (1 - z) * (1 - new * new)
                gate = np.concatenate([d * (before - new) * z * (1 - z), d_new * s * r * (1 - r), d_new], axis=1)
                inner = np.concatenate([gate[:, : 2 * h], d_new * r], axis=1)
                gw += inputs[place[:, t]].T @ gate
                gb += gate.sum(axis=0)
                gu += before.T @ inner
                carry = d * z + inner @ u.T
            grad |= {f"W{side}": gw, f"U{side}": gu, f"b{side}": gb}
        return grad


def evidence(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of the positive label for each table slot.

    ``counts`` holds the documents of each label that have the slot, ``sizes`` all documents of each label.
    """
    share = max(1, sizes[1]) / max(1, sizes[0])
    out = np.empty(counts[0].shape, dtype=np.float32)
    for table, no, yes in zip(out, *counts):  # one table at a time, as the logarithms need twice its room
        table[:] = np.log(yes + share) - np.log(no + np.float32(1)) - np.log(share)
    out[:, 0] = 0
    return out


def _own_rows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of inputs as rows and places; places without evidence share the last row."""
    n = len(inputs) * WINDOW
    rows = np.concatenate([inputs.reshape(n, INPUTS), np.zeros((1, INPUTS), np.float32)])
    return rows, np.where(inputs.any(axis=2), np.arange(n).reshape(-1, WINDOW), n)


def train(texts: list[str | None], labels: np.ndarray, positive_share: float, turns: int = 4, steps: int = 150) -> tuple[np.ndarray, Network]:
    """Evidence tables and network from labelled texts.

    A document's label belongs to its strongest window, which is picked anew at every turn.  ``positive_share`` is
    the share of positive documents where the scores will be used.
    """
    labels = np.asarray(labels, dtype=np.float32)
    half = np.arange(len(labels)) % 2
    counts = np.zeros((2, 2, INPUTS, 1 << SLOTS), dtype=np.min_scalar_type(max(1, len(texts))))
    n = 0
    for first, words in runs(texts):
        n += len(words.windows()[0])
        for i, (start, count) in enumerate(zip(words.first, words.count), first):
            if count:
                mine, stop = counts[half[i], int(labels[i])], start + count
                mine[0][np.unique(words.word[start:stop])] += 1
                a, b = words.segments[start], words.segments[stop] if stop < len(words.word) else None
                for k, slots in enumerate(words.grams, 1):
                    mine[k][np.unique(slots[a:b])] += 1
    sizes = np.array([[np.sum((half == side) & (labels == label)) for label in (0, 1)] for side in (0, 1)])
    crossed = [evidence(counts[1 - side], sizes[1 - side]) for side in (0, 1)]
    counts[0] += counts[1]
    tables = evidence(counts[0], sizes.sum(axis=0))
    del counts
    if not n:
        return tables, Network()

    doc_of, inputs, at = np.empty(n, dtype=np.int64), np.empty((n, WINDOW, INPUTS), dtype=np.float32), 0
    for first, words in runs(texts):
        own = [words.inputs(t) for t in crossed]
        doc, place = words.windows()
        side = half[doc + first]
        part = inputs[at : at + len(doc)]
        for k in (0, 1):
            part[side == k] = own[k][place[side == k]]
        doc_of[at : at + len(doc)] = doc + first
        at += len(doc)
    del crossed, own, words
    doc = doc_of
    scores = inputs.max(axis=(1, 2))
    net, r = Network(), np.random.default_rng(1)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step = 0
    for turn in range(turns):
        if turn:
            scores = np.concatenate([net.forward(*_own_rows(inputs[i : i + 1_024])) for i in range(0, n, 1_024)])
        order = np.lexsort((scores, doc))
        top = order[np.append(doc[order][1:] != doc[order][:-1], True)]
        for _ in range(steps):
            pick = r.choice(top, min(256, len(top)), replace=False)
            step += 1
            for k, g in net.gradients(*_own_rows(inputs[pick]), labels[doc[pick]]).items():
                m = moments[k]
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                net.p[k] = (net.p[k] - 0.02 * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    odds = lambda share: np.log(share / (1 - share))
    net.p["bias"] = (net.p["bias"] + odds(positive_share) - odds(np.clip(labels.mean(), 0.001, 0.999))).astype(np.float32)
    return tables, net


def score_texts(texts, tables: np.ndarray, net: Network, blank_score: float) -> np.ndarray:
    """Highest window score of each text."""
    parts = []
    for _, words in runs(texts):
        best = np.full(len(words.count), -np.inf)
        doc, place = words.windows()
        inputs = words.inputs(tables)
        for i in range(0, len(doc), 8_192):
            np.maximum.at(best, doc[i : i + 8_192], net.forward(inputs, place[i : i + 8_192]))
        parts.append(np.where(words.count > 0, _sigmoid(best), blank_score))
    return np.concatenate(parts) if parts else np.empty(0)


def _scorer(shared, blank_score: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, net = shared.value
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": score_texts(pdf["text"], tables, net, blank_score)})
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = 3_000) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) between 0 and 1, after learning from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null) of the documents to learn from.  At most ``sample``
    documents of each label are used to fit the network, picked by a hash of their ids.  Returns ``doc_id`` and
    ``score`` for each row of ``docs``.  Null, empty and blank texts score as low as the share of toxic labels, or
    0.5 if nothing is labelled; so does everything if only one label occurs.
    """
    texts = python_ready(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
                          ).where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    seen = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = seen.get(1, 0) / max(1, sum(seen.values())) if seen else 0.5
    if len(seen) < 2:
        return texts.select("doc_id", F.lit(float(share)).alias("score"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    rows = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    model = train([r["text"] for r in rows], np.array([r["toxic"] for r in rows]), share)
    return texts.mapInPandas(_scorer(docs.sparkSession.sparkContext.broadcast(model), share), "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more; same columns."""
    return drop_rows(docs, toxicity_scores(docs, labels).where(F.col("score") >= limit))
