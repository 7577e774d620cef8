"""Near-duplicate groups by banded MinHash and sequential Bayesian verification.

Every text becomes its set of five-word shingles.  Texts with equal sets collapse to the one with the smallest id.
Bands of MinHash values propose candidates; their signatures are compared batch by batch, and a pair is dropped as
soon as the posterior probability that it reaches the wanted similarity falls below the chosen miss probability.
What survives is verified on the full sets.

A group of n near copies is never expanded into its n * n pairs.  First each bucket's members are compared with the
bucket's smallest id, which settles most of a group.  Then only members that are still in different components meet,
in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import hashing
from ludex.llm.frames import components, group_bounds, keep_rows, python_ready, stored, text_version, whole_groups

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 5
STEP = 20
BLOCK = 2_000

_MULTIPLIERS = hashing.seeds(BANDS * ROWS, 7) | np.uint64(1)
_BAND_SEEDS = hashing.seeds(BANDS, 11)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of a non-empty shingle set."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(low, (shingles[i : i + 512, None] * _MULTIPLIERS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def buckets(sign: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band of a signature."""
    key = _BAND_SEEDS.copy()
    for column in sign.reshape(BANDS, ROWS).T:
        key = hashing.mix(key + column.astype(np.uint64))
    return key.view(np.int64)


def fewest_matches(similarity: float, miss: float) -> np.ndarray:
    """For 1, 2, ... compared values, the fewest matches at which a pair stays a candidate.

    With a uniform prior, the posterior probability of at least ``similarity`` after m matches in n comparisons is
    that of at most m successes in n + 1 draws.
    """
    least = []
    for n in range(1, BANDS * ROWS + 1):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def plausible(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Indices of the signature pairs that survive every batch of comparisons."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k in range(0, BANDS * ROWS, STEP):
        matches = matches + (a[alive, k : k + STEP] == b[alive, k : k + STEP]).sum(axis=1)
        stay = matches >= least[k + STEP - 1]
        alive, matches = alive[stay], matches[stay]
    return alive


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for words in hashing.word_hashes(pdf["text"], lower=True):
            shingles = hashing.shingle_set(words, SHINGLE_WORDS)
            found = buckets(signature(shingles)) if len(shingles) else None
            rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), found))
        out = pd.DataFrame(rows, columns=["n_shingles", "content", "buckets"])
        yield out.assign(doc_id=pdf["doc_id"].to_numpy())


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sets = [hashing.shingle_set(w, SHINGLE_WORDS) for w in hashing.word_hashes(pdf["text"], lower=True)]
        yield pd.DataFrame({
            "doc_id": pdf["doc_id"],
            "sign": [signature(s).tobytes() if len(s) else None for s in sets],
            "shingles": [s.tobytes() for s in sets],
        }).dropna()


def _stack(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint32).reshape(-1, BANDS * ROWS)


def _plausible_pairs(least: np.ndarray) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pdf.iloc[plausible(_stack(pdf["sign_a"]), _stack(pdf["sign_b"]), least)][["a", "b"]]
    return run


def _verified_pairs(percent: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            links = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                     for x, y in zip(pdf["set_a"], pdf["set_b"])]
            yield pdf.loc[np.array(links, dtype=bool), ["a", "b"]]
    return run


def _links_in_blocks(least: np.ndarray, percent: int) -> Callable:
    """Links between members of one bucket that are still in different components."""
    keys = ["bucket", "q", "t"]

    def first_shared(x: np.ndarray, ys: np.ndarray) -> np.ndarray:
        return (ys == x).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)

    def block(pdf: pd.DataFrame) -> Iterator[tuple[int, int]]:
        ask, held = pdf[pdf["asks"]], pdf[~pdf["asks"]]
        if not len(ask) or not len(held):
            return
        ids, signs = held["doc_id"].to_numpy(), _stack(held["sign"])
        sets = [np.frombuffer(s, np.uint64) for s in held["shingles"]]
        sizes = np.array([len(s) for s in sets])
        root = {c: c for c in pdf["component_id"]}
        now = held["component_id"].to_numpy().copy()

        def find(c: int) -> int:
            while root[c] != c:
                c = root[c]
            return c

        for one, own, sign, raw in zip(ask["doc_id"], ask["component_id"], _stack(ask["sign"]), ask["shingles"]):
            mine, shingles = find(own), np.frombuffer(raw, np.uint64)
            rest = np.flatnonzero((now != mine) & (100 * np.minimum(sizes, len(shingles))
                                                   >= percent * np.maximum(sizes, len(shingles))))
            rest = rest[plausible(np.broadcast_to(sign, (len(rest), len(sign))), signs[rest], least)]
            if not len(rest):
                continue
            band = (buckets(sign) == pdf["bucket"].iloc[0]).argmax()
            rest = rest[first_shared(sign, signs[rest]) == band]
            for i in rest:
                if now[i] != mine and similar(shingles, sets[i], percent):
                    other = now[i]
                    low, high = min(mine, other), max(mine, other)
                    root[high] = low
                    now[now == high] = low
                    mine = low
                    yield int(one), int(ids[i])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in whole_groups(batches, keys):
            bounds = group_bounds(pdf, keys)
            found = [link for i, j in zip(bounds[:-1], bounds[1:]) for link in block(pdf.iloc[i:j])]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 85, miss: float = 1e-6) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` similarity, directly or through others.

    ``docs`` needs ``doc_id`` (whole number) and ``text``.  Returns one row for each input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (whether that is the row's own).
    Null, empty and blank texts have no shingles and are linked with nothing.  Rows that share an id count as one
    document; a row without an id is kept and has no component.
    """
    least = fewest_matches(percent / 100, miss)
    texts = python_ready(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = stored(
        texts.mapInPandas(_describe, "n_shingles long, content binary, buckets array<long>, doc_id long"), "near-dedup"
    )
    filled = known.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("content").agg(F.min("doc_id").alias("first_id")), "near-dedup")
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id"), "content"), ["doc_id", "content"], "left_semi")

    entries = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    crowds = entries.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last")).where("center < last")
    shared = stored(entries.join(crowds.drop("last"), "bucket"), "near-dedup")
    # An id can come with several texts; all of them are looked up under that id.
    sets = stored(
        texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInPandas(_sets, "doc_id long, sign binary, shingles binary"), "near-dedup"
    )
    side = {s: sets.select(F.col("doc_id").alias(s), F.col("sign").alias(f"sign_{s}")) for s in "ab"}
    full = {s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"}
    pairs = shared.where("doc_id <> center").select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = pairs.join(side["b"], "b").join(side["a"], "a").mapInPandas(_plausible_pairs(least), "a long, b long")
    links = stored(likely.join(full["b"], "b").join(full["a"], "a").mapInPandas(_verified_pairs(percent), "a long, b long"),
                   "near-dedup")
    # Every set of one content is the same text's, so repeated ids are joined through their contents.
    same_id = filled.join(classes, "content").where("doc_id <> first_id").groupBy("doc_id").agg(
        F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a < b").select("a", "b")
    links = links.unionByName(same_id)
    settled = components(links, "near-dedup")

    rest = shared.join(settled, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    open_buckets = rest.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("component_id").alias("low"), F.max("component_id").alias("high"),
        F.min_by("component_id", "doc_id").alias("main"),
    ).where("n > 2 AND low < high").drop("low", "high")
    rest = stored(rest.join(open_buckets, "bucket").withColumn("apart", F.col("component_id") != F.col("main")), "near-dedup")
    blocks = rest.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("n_t"), F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("n_q"))
    rest = rest.where("doc_id <> center OR apart").join(blocks, "bucket")
    spot = F.xxhash64("doc_id")
    held = rest.select("bucket", "doc_id", "component_id", F.lit(False).alias("asks"),
                       F.explode(F.sequence(F.lit(0), F.col("n_q") - 1)).alias("q"), F.pmod(spot, "n_t").cast("int").alias("t"))
    asks = rest.where("apart").select("bucket", "doc_id", "component_id", F.lit(True).alias("asks"),
                                      F.pmod(spot, "n_q").cast("int").alias("q"),
                                      F.explode(F.sequence(F.lit(0), F.col("n_t") - 1)).alias("t"))
    more = (
        held.unionByName(asks).join(sets, "doc_id").repartition("bucket", "q", "t").sortWithinPartitions("bucket", "q", "t")
        .mapInPandas(_links_in_blocks(least, percent), "a long, b long")
    )
    groups = components(links.unionByName(more), "near-dedup")

    labels = classes.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "content", F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        known.select("doc_id", "n_shingles", "content")
        .join(labels, "content", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id; same columns.

    Rows that share an id are told apart by their texts, so a text is only dropped for one that it resembles.  Every row
    without an id stays.
    """
    names = docs.select(text_version(docs).alias("version"), F.col("doc_id").cast("long").alias("name"), F.col("text"))
    groups = near_duplicate_groups(names.select(F.col("version").alias("doc_id"), "text"), percent)
    members = groups.select(F.col("doc_id").alias("version"), "component_id").join(names.drop("text").distinct(), "version")
    kept = members.groupBy("component_id").agg(F.min(F.struct("name", "version")).alias("first")).select("first.version")
    return keep_rows(docs, kept)
