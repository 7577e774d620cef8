"""Exact all-pairs nearest neighbours by blocks.

Joining users through the games they share makes (raters per game)^2 pairs, so
one popular game dominates the work.  Instead, targets and candidates are each
packed into blocks of bounded size, and a cross join of the blocks brings every
pair of them together.  Its tasks read the packed candidates again for each
target block, so nothing is copied on disk.  A task keeps the best k candidates
of each target while it goes through its blocks, in NumPy: games that many of
both sides rated are multiplied densely, all others entry by entry, and only
pairs at least as near as the k-th so far are looked at again.  A final
per-target top k over the lists of all tasks gives the exact answer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import ensure_importable, written_once

NEIGHBOR_SCHEMA = "user_id long, neighbor_id long, distance double"


def sparse_rows(long_df: DataFrame, id_col: str, key_col: str, value_col: str) -> DataFrame:
    """One row per id with parallel arrays of keys and values, plus the norm."""
    return long_df.groupBy(id_col).agg(
        F.collect_list(key_col).alias("keys"),
        F.collect_list(F.col(value_col).cast("double")).alias("vals"),
        F.sqrt(F.sum(F.col(value_col).cast("double") * F.col(value_col).cast("double"))).alias("norm"),
    )


def dense_rows(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Dense vectors as sparse rows whose keys are the component numbers."""
    return df.select(
        F.col(id_col),
        F.sequence(F.lit(0), F.size(vec_col) - 1).cast("array<long>").alias("keys"),
        F.col(vec_col).cast("array<double>").alias("vals"),
        F.sqrt(F.aggregate(vec_col, F.lit(0.0), lambda acc, v: acc + v * v)).alias("norm"),
    )


def _block_of(col: str, blocks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(blocks)).cast("int")


#: Columns of a packed block: ids and norms of its rows, its distinct keys, where the entries of each key start, and the
#: row and value of every entry in key order.
PACKED = {"ids": np.int64, "norms": np.float64, "keys": np.int64, "starts": np.int64, "rows": np.int32, "vals": np.float64}
#: Bytes of packed candidates that a task goes through for each of its target blocks.
TASK_BYTES = 96 << 20
#: Targets compared with a candidate block at a time.
TILE = 64
#: Keys that are multiplied densely, at most, and the share of pairs that must have a key for that.
DENSE_KEYS, DENSE_SHARE = 1024, 0.005
#: Products of single entries made at a time.
PRODUCTS = 1 << 21
#: More than the rounding of distances to 9 decimals can change.
MARGIN = 2e-9


def _pack(block: pd.DataFrame) -> pd.DataFrame:
    """One row with the sparse rows of a block in id order, their entries sorted by key."""
    block = block.sort_values("id", kind="stable")
    lengths = [0 if k is None else len(k) for k in block["keys"]]
    rows, keys, vals = np.repeat(np.arange(len(block)), lengths), np.empty(0, np.int64), np.empty(0)
    if sum(lengths):
        keys = np.concatenate([np.asarray(k, dtype=np.int64) for k in block["keys"] if k is not None])
        vals = np.concatenate([np.asarray(v, dtype=np.float64) for v in block["vals"] if v is not None])
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    parts = {"ids": block["id"], "norms": block["norm"].fillna(0.0), "keys": distinct, "starts": np.append(starts, len(keys)),
             "rows": rows[order], "vals": vals[order]}
    return pd.DataFrame({name: [np.asarray(part).astype(PACKED[name]).tobytes()] for name, part in parts.items()})


def _packed(rows: DataFrame, blocks: int, side: str) -> DataFrame:
    """Sparse rows ``(id, keys, vals, norm)`` as one row per block, its columns in a struct named ``side``."""
    packed = rows.groupBy(_block_of("id", blocks).alias("block")).applyInPandas(
        _pack, ", ".join(f"{name} binary" for name in PACKED))
    return packed.select(F.struct(*PACKED).alias(side))


def _unpacked(column: pa.StructArray, row: int) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(column.field(name)[row].as_buffer(), dtype=kind) for name, kind in PACKED.items()}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the given ranges, and the range that it belongs to."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(owner)) + (starts - np.cumsum(lengths) + lengths)[owner], owner


def _dense(block: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The entries of the keys at positions ``at`` as a matrix of rows by keys."""
    entries, owner = _ranges(block["starts"][at], np.diff(block["starts"])[at])
    side = np.zeros((len(block["ids"]), len(at)))
    side[block["rows"][entries], owner] = block["vals"][entries]
    return side


def _dots(targets: dict[str, np.ndarray], cands: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Dot products of a few targets after another with all candidates, with the number of the first of these targets."""
    _, t_at, c_at = np.intersect1d(targets["keys"], cands["keys"], assume_unique=True, return_indices=True)
    t_many, c_many = np.diff(targets["starts"])[t_at], np.diff(cands["starts"])[c_at]
    share = t_many / len(targets["ids"]) * (c_many / len(cands["ids"]))
    heavy = np.zeros(len(share), dtype=bool)
    heavy[np.argsort(-share, kind="stable")[:DENSE_KEYS]] = True
    heavy &= share >= DENSE_SHARE
    left, right = _dense(targets, t_at[heavy]), _dense(cands, c_at[heavy]).T
    # The other entries of the targets by row, each with the range of candidate entries that it meets.
    entries, owner = _ranges(targets["starts"][t_at[~heavy]], t_many[~heavy])
    order = np.argsort(targets["rows"][entries], kind="stable")
    row, val = targets["rows"][entries][order].astype(np.int64), targets["vals"][entries][order]
    start, many = cands["starts"][c_at[~heavy]][owner][order], c_many[~heavy][owner][order]
    width = len(cands["ids"])
    for first in range(0, len(targets["ids"]), TILE):
        dots = left[first : first + TILE] @ right
        i, end = np.searchsorted(row, (first, first + TILE))
        made = np.cumsum(many[i:end])
        while i < end:
            done = made[len(made) - (end - i)] - many[i]
            j = max(i + 1, end - len(made) + int(np.searchsorted(made, done + PRODUCTS, side="right")))
            met, own = _ranges(start[i:j], many[i:j])
            cell = (row[i:j] - first)[own] * width + cands["rows"][met]
            dots += np.bincount(cell, val[i:j][own] * cands["vals"][met], minlength=dots.size).reshape(dots.shape)
            i = j
        yield first, dots


class _Nearest:
    """The k nearest candidates so far of every target of a block."""

    def __init__(self, targets: dict[str, np.ndarray], k: int):
        self.targets, self.k = targets, k
        # Sorted by target, then from the nearest on.
        self.row, self.id, self.distance = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        #: Cosine that a candidate must reach; none is needed before a target has k candidates.
        self.least = np.full(len(targets["ids"]), -np.inf)

    def add(self, cands: dict[str, np.ndarray]) -> None:
        ids, norms = self.targets["ids"], self.targets["norms"]
        reach = np.where(cands["norms"] > 0, cands["norms"], np.inf)
        own = np.minimum(np.searchsorted(cands["ids"], ids), len(cands["ids"]) - 1)
        rows, cols, found = [self.row], [self.id], [self.distance]
        for first, dots in _dots(self.targets, cands):
            least, norm = self.least[first : first + TILE], norms[first : first + TILE]
            apart = least > 0
            bound = np.where(apart, np.maximum(least, 0) * norm, np.inf)[:, None] * reach
            row, col = np.divmod(np.flatnonzero((dots >= bound).ravel()), len(reach))
            # Many candidates can be at distance 1, so the other targets take the first k of those that tie with the k-th.
            picked = [(row, col)]
            for i in np.flatnonzero(~apart):
                key = self._keys(self._distances(dots[i], norm[i] * cands["norms"]))
                last = np.partition(key, self.k - 1)[self.k - 1] if len(key) > self.k else key.max()
                near = np.concatenate([np.flatnonzero(key < last), np.flatnonzero(key == last)[: self.k], own[first + i : first + i + 1]])
                picked.append((np.full(len(near), i), near))
            row, col = (np.concatenate(x) for x in zip(*picked))
            row, col = np.divmod(np.unique(row * len(reach) + col), len(reach))
            rows.append(row + first)
            cols.append(cands["ids"][col])
            found.append(self._distances(dots[row, col], norm[row] * cands["norms"][col]))
        self._keep(np.concatenate(rows), np.concatenate(cols), np.concatenate(found))

    @staticmethod
    def _distances(dots: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.where(norms > 0, 1.0 - dots / np.where(norms > 0, norms, 1.0), 1.0)

    @staticmethod
    def _keys(distances: np.ndarray) -> np.ndarray:
        return np.rint(distances * 1e9).astype(np.int64)

    def _keep(self, row: np.ndarray, ids: np.ndarray, distance: np.ndarray) -> None:
        order = np.lexsort((ids, ids != self.targets["ids"][row], self._keys(distance), row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order, row, place = order[place < self.k], row[place < self.k], place[place < self.k]
        self.row, self.id, self.distance = row, ids[order], distance[order]
        last = place == self.k - 1
        self.least[row[last]] = 1.0 - self.distance[last] - MARGIN

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"user_id": self.targets["ids"][self.row], "neighbor_id": self.id, "distance": self.distance})


def _local_top_k(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = None
        for batch in batches:
            for i in range(batch.num_rows):
                targets = _unpacked(batch.column("target"), i)
                if nearest is None or nearest.targets["ids"][0] != targets["ids"][0]:
                    if nearest:
                        yield nearest.batch()
                    nearest = _Nearest({name: part.copy() for name, part in targets.items()}, k)
                nearest.add(_unpacked(batch.column("candidate"), i))
        if nearest:
            yield nearest.batch()

    return run


def nearest_neighbors(
    targets: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 2048,
) -> DataFrame:
    """Exact k nearest candidates of every target by cosine distance.

    ``targets`` and ``candidates`` are sparse rows ``(id, keys, vals, norm)``
    (see ``sparse_rows``); a candidate may have empty arrays, giving distance 1.
    Distance is 1 - cos rounded to 9 decimals.  Ties go to the target itself
    first, then ascending neighbour id.  A block holds about ``block_size``
    targets at most, or four times as many candidates.  Returns
    ``(user_id, neighbor_id, distance, rank)`` with rank from 1.
    """
    spark = targets.sparkSession
    ensure_importable(spark)
    # Both sides are counted before they are packed; their own plans run only once.
    t = written_once(targets.toDF("id", "keys", "vals", "norm"), "neighbor_targets")
    c = written_once(candidates.toDF("id", "keys", "vals", "norm"), "neighbor_candidates")
    n_t = t.count()
    n_c, entries = c.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
    if n_t == 0 or n_c == 0:
        return spark.createDataFrame([], NEIGHBOR_SCHEMA + ", rank long")
    # Small inputs get smaller blocks, so that every core has some.
    tb = max(math.ceil(n_t / block_size), min(2 * spark.sparkContext.defaultParallelism, math.ceil(n_t / TILE)))
    cb = math.ceil(n_c / (4 * block_size))
    shares = min(cb, math.ceil((12 * entries + 16 * n_c) / TASK_BYTES))
    pairs = _packed(t, tb, "target").repartition(tb).crossJoin(
        _packed(c, cb, "candidate").repartition(shares).hint("shuffle_replicate_nl"))
    rounded = pairs.mapInArrow(_local_top_k(k), NEIGHBOR_SCHEMA).withColumn("distance", F.round("distance", 9))
    w = Window.partitionBy("user_id").orderBy(
        F.col("distance").asc(), (F.col("neighbor_id") != F.col("user_id")).asc(), F.col("neighbor_id").asc()
    )
    return rounded.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)


#: Rows and entries in a block when the distances of listed pairs are taken.
PAIR_ROWS, PAIR_ENTRIES = 8192, 1 << 21


def _by_row(block: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the entries of each row start, and the key and value of every entry, by row and then by key."""
    order = np.argsort(block["rows"], kind="stable")
    keys = np.repeat(block["keys"], np.diff(block["starts"]))[order]
    return np.searchsorted(block["rows"][order], np.arange(len(block["ids"]) + 1)), keys, block["vals"][order]


def _pair_dots(targets: dict[str, np.ndarray], cands: dict[str, np.ndarray], row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Dot product of target ``row[i]`` with candidate ``col[i]`` for every i."""
    dots = np.zeros(len(row))
    if not len(targets["vals"]) or not len(cands["vals"]):
        return dots
    t_start, t_key, t_val = _by_row(targets)
    c_start, c_key, c_val = _by_row(cands)
    width = len(cands["keys"])
    cells = np.repeat(np.arange(len(cands["ids"])), np.diff(c_start)) * width + np.searchsorted(cands["keys"], c_key)
    place = np.minimum(np.searchsorted(cands["keys"], t_key), width - 1)
    shared = cands["keys"][place] == t_key
    many = np.diff(t_start)[row]
    made, i = np.cumsum(many), 0
    while i < len(row):
        j = max(i + 1, int(np.searchsorted(made, made[i] - many[i] + PRODUCTS, side="right")))
        entry, pair = _ranges(t_start[row[i:j]], many[i:j])
        entry, pair = entry[shared[entry]], pair[shared[entry]]
        cell = col[i:j][pair] * width + place[entry]
        at = np.minimum(np.searchsorted(cells, cell), len(cells) - 1)
        met = cells[at] == cell
        dots[i:j] = np.bincount(pair[met], t_val[entry[met]] * c_val[at[met]], minlength=j - i)
        i = j
    return dots


def _pack_listed(targets: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    lists = {name: [pairs[name].to_numpy(dtype=np.int64).tobytes()] for name in ("user_id", "neighbor_id")}
    return _pack(targets).assign(**lists)


def _listed_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            listed = batch.column("target")
            targets, cands = _unpacked(listed, i), _unpacked(batch.column("candidate"), i)
            users, others = (np.frombuffer(listed.field(name)[i].as_buffer(), dtype=np.int64) for name in ("user_id", "neighbor_id"))
            if not len(users) or not len(targets["ids"]):
                continue
            row = np.minimum(np.searchsorted(targets["ids"], users), len(targets["ids"]) - 1)
            col = np.minimum(np.searchsorted(cands["ids"], others), len(cands["ids"]) - 1)
            here = (targets["ids"][row] == users) & (cands["ids"][col] == others)
            row, col = row[here], col[here]
            distance = _Nearest._distances(_pair_dots(targets, cands, row, col), targets["norms"][row] * cands["norms"][col])
            yield pa.RecordBatch.from_pydict({"user_id": users[here], "neighbor_id": others[here], "distance": distance})


def pair_distances(pairs: DataFrame, targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cosine distance, rounded to 9 decimals, of every pair ``(user_id, neighbor_id)`` of a target and a candidate.

    Both sides are stored sparse rows ``(id, keys, vals, norm)`` with one row per id.  Pairs travel with the vectors of a
    block of targets and meet the packed candidates in a cross join, so no vector is copied for each of its pairs.  Pairs
    of unknown ids drop out.
    """
    ensure_importable(targets.sparkSession)
    sizes = F.count(F.lit(1)), F.coalesce(F.sum(F.size("keys")), F.lit(0))
    (n_t, e_t), (n_c, e_c) = (side.agg(*sizes).first() for side in (targets, candidates))
    tb, cb = (max(1, math.ceil(n / PAIR_ROWS), math.ceil(e / PAIR_ENTRIES)) for n, e in ((n_t, e_t), (n_c, e_c)))
    tb = max(tb, min(2 * targets.sparkSession.sparkContext.defaultParallelism, math.ceil(n_t / TILE)))
    shares = max(1, min(cb, math.ceil((12 * e_c + 16 * n_c) / TASK_BYTES)))
    names = [*PACKED, "user_id", "neighbor_id"]
    listed = targets.groupBy(_block_of("id", tb).alias("block")).cogroup(
        pairs.select("user_id", "neighbor_id").groupBy(_block_of("user_id", tb).alias("block"))
    ).applyInPandas(_pack_listed, ", ".join(f"{name} binary" for name in names))
    met = listed.select(F.struct(*names).alias("target")).repartition(tb).crossJoin(
        _packed(candidates, cb, "candidate").repartition(shares).hint("shuffle_replicate_nl"))
    return met.mapInArrow(_listed_distances, NEIGHBOR_SCHEMA).withColumn("distance", F.round("distance", 9))
