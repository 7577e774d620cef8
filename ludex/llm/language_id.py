"""Language identification by interpolated Kneser-Ney character models.

Every language gets a model over runs of four characters, counted over all its texts.  The models live in arrays sorted
by the packed run.  A text gets the language with the lowest cross-entropy per character.  Scores and the rejection limit
are calibrated on all labelled texts.

Texts are read as lower-case letters; anything else is a space.  Letters beyond Latin-1 share a few code classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import hashing
from ludex.llm.frames import python_ready

ORDER = 4
DISCOUNT = 0.75
#: Sharpness that scores can have.
HEATS = [2.0**k for k in range(-6, 3)]
_SLOTS = 21
_SPACE = 32
_classes: list[np.ndarray] = []


def classes() -> np.ndarray:
    """Code class (8 bits) of every code point: letters as they are or hashed, all else a space."""
    if not _classes:
        letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        code = np.arange(0x110000)
        shared = 128 + (hashing.mix(code.astype(np.uint64)) % np.uint64(32)).astype(np.int64)
        _classes.append(np.where(letter, np.where(code < 256, code, shared), _SPACE).astype(np.uint8))
    return _classes[0]


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Packed run of four classes ending at each letter or space of the texts, and the number of runs of each text."""
    joined = "\0".join("   " + (t or "").lower() + " " for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.cumsum(points == 0) if "\0" in joined else np.zeros(len(points), dtype=np.int64)
    if owner[-1:].sum() != len(texts) - 1:  # a text holds the separator itself
        return letter_runs([t and t.replace("\0", " ") for t in texts])
    code = classes()[points]
    space = code == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    code, owner = code[keep].astype(np.uint32), owner[keep]
    packed = code.copy()
    for k in range(1, ORDER):
        before = np.full(len(code), _SPACE, dtype=np.uint32)
        before[k:] = np.where(owner[k:] == owner[:-k], code[:-k], _SPACE)
        packed |= before << np.uint32(8 * k)
    blank = packed == np.uint32(0x20202020)
    return packed[~blank], np.bincount(owner[~blank], minlength=len(texts))


def in_parts(texts: pd.Series, most: int = hashing.SEGMENT) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` characters together."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield first, i
            first, size = i, 0
        size += len(text or "") + 4
    if len(texts):
        yield first, len(texts)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for lang, rows in pdf.groupby("lang"):
            texts, parts = rows["text"].tolist(), []
            for i, j in in_parts(texts):
                found, n = np.unique(letter_runs(texts[i:j])[0], return_counts=True)
                parts.append(pd.Series(n, index=found))
            total = pd.concat(parts).groupby(level=0).sum()
            yield pd.DataFrame({"lang": lang, "run": total.index.to_numpy().astype(np.int64), "n": total.to_numpy()})


def _find(sorted_codes: np.ndarray, values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    if not len(sorted_codes):
        return np.zeros(len(codes))
    at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return np.where(sorted_codes[at] == codes, values[at], 0.0)


class KneserNey:
    """Interpolated Kneser-Ney model of one language."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        order = np.argsort(runs)
        runs, counts = runs[order].astype(np.uint64), counts[order].astype(np.float64)
        self.levels = []
        for n in range(ORDER, 0, -1):
            context, start, many = np.unique(runs >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, start)
            own = np.maximum(counts - DISCOUNT, 0) / np.repeat(total, many)
            self.levels.append((runs, own, context, DISCOUNT * many / total))
            if n > 1:
                # Lower orders count the different characters that come before a run.
                runs, counts = np.unique(runs & np.uint64((1 << 8 * (n - 1)) - 1), return_counts=True)
                counts = counts.astype(np.float64)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the last character of each run after the ones before it."""
        result, weight = np.zeros(len(codes)), np.ones(len(codes))
        for n, (runs, own, context, backoff) in zip(range(ORDER, 0, -1), self.levels):
            part = codes.astype(np.uint64) & np.uint64((1 << 8 * n) - 1)
            rest = _find(context, backoff, part >> np.uint64(8))
            result += weight * _find(runs, own, part)
            weight = weight * np.where(rest > 0, rest, 1.0)
        return result + weight / 256


class Languages:
    """The models of all languages, with their log-probabilities side by side for every run that any of them knows."""

    def __init__(self, models: dict[str, KneserNey]):
        self.names, self.models = sorted(models), models
        self.runs = np.unique(np.concatenate([m.levels[0][0] for m in models.values()])).astype(np.uint32)
        self.logs = self._logs(self.runs)
        self.entry = np.zeros(1 << _SLOTS, dtype=np.int32)
        self.entry[self._slot(self.runs)] = np.arange(len(self.runs))

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)).astype(np.int64)

    def _logs(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([np.log(self.models[n].probability(codes)) for n in self.names], axis=1).astype(np.float32)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and its number of characters."""
        codes, counts = letter_runs(texts)
        at = self.entry[self._slot(codes)]
        missed = np.flatnonzero(self.runs[at] != codes)
        logs = self.logs[at]
        if len(missed):
            new, back = np.unique(codes[missed], return_inverse=True)
            logs[missed] = self._logs(new)[back]
        sums, filled = np.zeros((len(texts), len(self.names))), counts > 0
        if filled.any():
            sums[filled] = np.add.reduceat(logs, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.float64)
        return -sums / np.maximum(counts, 1)[:, None], counts


def scores(entropy: np.ndarray, heat: float) -> np.ndarray:
    """Share of each language in a softmax over the cross-entropies of a text."""
    gain = np.exp((entropy.min(axis=1, keepdims=True) - entropy) / heat)
    return gain / gain.sum(axis=1, keepdims=True)


def _measure(shared) -> Callable:
    """By language, sums over labelled texts: their number, own entropy and its square, and the loss at each sharpness."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for pdf in batches:
            texts = pdf["text"].tolist()
            for i, j in in_parts(texts):
                entropy, counts = model.entropies(texts[i:j])
                langs, entropy = pdf["lang"].to_numpy()[i:j][counts > 0], entropy[counts > 0]
                own, rows = np.searchsorted(model.names, langs), np.arange(len(langs))
                mine = entropy[rows, own]
                found = {"lang": langs, "n": 1, "own": mine, "squares": mine**2}
                losses = {f"loss{k}": -np.log(scores(entropy, heat)[rows, own] + 1e-9) for k, heat in enumerate(HEATS)}
                yield pd.DataFrame(found | losses).groupby("lang", as_index=False).sum()
    return run


def calibrate(known: DataFrame, shared) -> tuple[float, np.ndarray]:
    """Sharpness of the score and each language's rejection limit, from all labelled texts (``text``, ``lang``)."""
    sums = ["own", "squares", *(f"loss{k}" for k in range(len(HEATS)))]
    parts = known.mapInPandas(_measure(shared), "lang string, n long, " + ", ".join(f"{name} double" for name in sums))
    total = parts.groupBy("lang").agg(*[F.sum(name).alias(name) for name in ("n", *sums)]).toPandas().set_index("lang")
    total = total.reindex(shared.value.names)
    mean = total["own"] / total["n"]
    spread = np.sqrt(np.maximum(total["squares"] / total["n"] - mean**2, 0))
    return HEATS[int(np.argmin(total[sums[2:]].sum()))], (mean + 4 * spread + 0.1).fillna(np.inf).to_numpy()


def _predict(shared, heat: float, highest: np.ndarray) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.names, "und"], dtype=object)
        for pdf in batches:
            texts = pdf["text"].tolist()
            for i, j in in_parts(texts):
                entropy, counts = model.entropies(texts[i:j])
                best = entropy.argmin(axis=1)
                score = np.where(counts > 0, scores(entropy, heat)[np.arange(len(best)), best], 0.0)
                lowest = entropy[np.arange(len(best)), best]
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].iloc[i:j], "lang_pred": names[np.where(counts > 0, best, -1)], "score": score,
                    "cross_entropy": lowest, "accepted": (counts > 0) & (lowest <= highest[best]),
                })
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every text of ``docs`` (``doc_id``, ``text``), learnt from ``labelled`` (``text``, ``lang``).

    All labelled texts are counted, and all calibrate the scores.  Returns for each row
    ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (nats per character) and ``accepted``: false for
    text that is unlike all the learnt languages.  A text that is null or has no letter gets ``und`` and score 0, as
    does every text if nothing is labelled.
    """
    texts = python_ready(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
                            ).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = known.mapInPandas(_count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    # Runs of four letters are bounded by the alphabets, however many texts there are.
    table = counts.toArrow().to_pandas()
    if not len(table):
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.lit(0.0).alias("cross_entropy"), F.lit(False).alias("accepted"))
    model = Languages({lang: KneserNey(t["run"].to_numpy(), t["n"].to_numpy()) for lang, t in table.groupby("lang")})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    heat, highest = calibrate(known, shared)
    return texts.mapInPandas(_predict(shared, heat, highest),
                             "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean")
