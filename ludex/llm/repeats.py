"""Removal of long passages that repeat across documents, by super-k-mer partitioning.

A window is a run of 50 words.  Its minimiser is the smallest hash among its ten-word runs, so equal windows have
equal minimisers.  Consecutive windows that share a minimiser travel as one packed string to the bucket of that
minimiser, where the windows are sorted and each is given the smallest document id it occurs in.  Minimisers that
occur in one document only cannot hold a repeated window; nothing travels for them.

Windows are compared by a 64-bit hash inside the bucket of a 64-bit minimiser.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import hashing
from ludex.llm.frames import in_slices, python_ready, stored, whole_groups

WINDOW = 50
MINIMISER_WORDS = 10
#: Longest run of windows in one packed string.
RUN = 256
#: Words in the packed strings that one bucket sorts in memory; the windows of larger buckets are aggregated by Spark.
CROWD = 1_000_000
#: Length of the texts whose runs are packed at a time; packed strings overlap, so they are several times as long.
PACKED_AT_ONCE = 1 << 21


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def super_kmers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows that share a minimiser."""
    if len(words) < WINDOW:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, empty
    low = sliding_min(hashing.hash_windows(words, MINIMISER_WORDS), WINDOW - MINIMISER_WORDS + 1)
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    lengths = np.diff(np.append(starts, len(low)))
    if lengths.max() > RUN:
        starts = np.concatenate([np.arange(s, s + n, RUN) for s, n in zip(starts, lengths)])
        lengths = np.diff(np.append(starts, len(low)))
    return low[starts].view(np.int64), starts, lengths


def _raw(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in in_slices(batches, "text"):
        rows = []
        for text, words in zip(pdf["text"], hashing.word_hashes(pdf["text"])):
            digest = hashlib.sha256(b" ".join(_raw(text).split())).hexdigest()
            rows.append((len(words), digest, *super_kmers(words)))
        out = pd.DataFrame(rows, columns=["n_words", "sha256", "minimisers", "starts", "lengths"])
        yield out.assign(doc_id=pdf["doc_id"].to_numpy(), version=pdf["version"].to_numpy())


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in in_slices(batches, "text", PACKED_AT_ONCE):
        rows = []
        for doc_id, version, text, runs in zip(pdf["doc_id"], pdf["version"], pdf["text"], pdf["runs"]):
            words = _raw(text).split()
            for run in runs:
                start, length = run["start"], run["length"]
                packed = b" ".join(words[start : start + length + WINDOW - 1])
                rows.append((run["minimiser"], run["crowded"], doc_id, version, start, packed))
        yield pd.DataFrame(rows, columns=["minimiser", "crowded", "doc_id", "version", "start", "packed"])


def _windows(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset in the row's string, and hash of every window of the packed strings."""
    hashes = list(hashing.word_hashes(x.decode("utf-8", "surrogatepass") for x in pdf["packed"]))
    found = [hashing.hash_windows(h, WINDOW) for h in hashes]
    counts = np.array([len(f) for f in found])
    row = np.repeat(np.arange(len(found)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, at, np.concatenate(found)


def _sort_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of words whose windows also occur in a document with a smaller id."""
    for pdf in whole_groups(in_slices(batches, "packed"), ["minimiser"]):
        row, at, window = _windows(pdf)
        ids, bucket = pdf["doc_id"].to_numpy()[row], pdf["minimiser"].to_numpy()[row]
        order = np.lexsort((ids, window, bucket))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (window[order][1:] != window[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
        smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.zeros(len(order), dtype=bool)
        later[order] = ids[order] > smallest
        row, at = row[later], at[later]
        if not len(row):
            continue
        first = np.ones(len(row), dtype=bool)
        first[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(first)
        long = np.diff(np.append(begin, len(row)))
        source = pdf.iloc[row[begin]]
        yield pd.DataFrame({"doc_id": source["doc_id"].to_numpy(), "version": source["version"].to_numpy(),
                            "start": source["start"].to_numpy() + at[begin], "length": long + WINDOW - 1})


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in in_slices(batches, "packed"):
        row, at, window = _windows(pdf)
        one = pdf.iloc[row]
        yield pd.DataFrame({"minimiser": one["minimiser"].to_numpy(), "window": window.view(np.int64),
                            "doc_id": one["doc_id"].to_numpy(), "version": one["version"].to_numpy(),
                            "start": one["start"].to_numpy() + at})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in in_slices(batches, "text"):
        rows = []
        for doc_id, version, text, spans in zip(pdf["doc_id"], pdf["version"], pdf["text"], pdf["spans"]):
            words = _raw(text).split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for span in spans:
                change[span["start"]] += 1
                change[span["start"] + span["length"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = b" ".join(w for w, g in zip(words, gone) if not g)
            rows.append((doc_id, version, int(gone.sum()), kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "version", "n_removed", "kept_text", "kept_sha256"])


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and cut the words of ``docs`` (``doc_id``, ``text``) that repeat an earlier document.

    A word goes if any 50-word window over it also starts in a document with a smaller id.  Returns a summary of
    every row (``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined by single spaces),
    and the cut texts (``doc_id``, ``kept_text``) of the documents that lost words.

    Null and blank texts have no words.  Texts under 50 words and rows without an id stay whole.  Rows that share an
    id do not count as repeats of each other.
    """
    texts = python_ready(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    scan = stored(texts.mapInPandas(_scan, "doc_id long, version long, n_words long, sha256 string, "
                                           "minimisers array<long>, starts array<int>, lengths array<int>"), "repeats")
    runs = scan.where("doc_id IS NOT NULL").select("doc_id", "version", F.explode(F.arrays_zip(
        F.col("minimisers").alias("minimiser"), F.col("starts").alias("start"), F.col("lengths").alias("length"))).alias("r")
    ).select("doc_id", "version", "r.*")
    common = runs.groupBy("minimiser").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.sum(F.col("length") + (WINDOW - 1)) > CROWD).alias("crowded")
    ).where("low < high").drop("low", "high")
    marked = runs.join(common, "minimiser").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("minimiser", "crowded", "start", "length")).alias("runs"))
    # The same row twice needs one look only.
    suspects = stored(texts.join(marked, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]), "repeats")
    packed = suspects.mapInPandas(
        _pack, "minimiser long, crowded boolean, doc_id long, version long, start int, packed binary")

    span = "doc_id long, version long, start int, length int"
    spans = packed.where("NOT crowded").repartition("minimiser").sortWithinPartitions("minimiser").mapInPandas(_sort_buckets, span)
    single = packed.where("crowded").mapInPandas(
        _single_windows, "minimiser long, window long, doc_id long, version long, start int")
    smallest = single.groupBy("minimiser", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    crowded = single.join(smallest, ["minimiser", "window"]).where("doc_id > low").select(
        "doc_id", "version", "start", F.lit(WINDOW).alias("length"))

    cuts = spans.unionByName(crowded).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    cut = stored(suspects.drop("runs").join(cuts, ["doc_id", "version"]).mapInPandas(
        _cut, "doc_id long, version long, n_removed long, kept_text string, kept_sha256 string"), "repeats")
    summary = scan.select("doc_id", "version", "n_words", "sha256").join(
        cut.drop("kept_text"), ["doc_id", "version"], "left"
    ).select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
             F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
    return summary, cut.select("doc_id", "kept_text")
