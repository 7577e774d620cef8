"""Non-negative factor model: fold-in, scores, error, training and its start.

The model is ``X ~ P Q`` with user factors ``P`` (users x r) and item factors
``Q`` (r x games), both non-negative, fitted on the zero-filled rating matrix
with the objective ``1/2 |X - PQ|^2 + alpha/2 (|P|^2 + |Q|^2)``.

Scale: users grow with the data, games do not (the catalog is fixed-size), so
item-side state (Q and r x r Gram matrices) may be broadcast after a size
check, while user-side state stays distributed in one row per user.  Per-user
solves run in Arrow batches through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.blocked import sparse_rows
from ludex.session import ensure_importable

RANK = 50
ALPHA = 0.01
# Item factors are broadcast to every task; refuse beyond this many values
# (rows x rank), which is far above a catalog of tens of thousands of games.
MAX_BROADCAST_VALUES = 50_000_000
# User-game scores that a task holds in memory at a time.
SCORES_AT_ONCE = 2_000_000
# Users or games that go through descent sweeps together; they stay in the processor's cache.
DESCENT_ROWS = 2048


class ItemFactors:
    """Item factors gathered once, with the lookup index the solvers need."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, alpha: float = ALPHA):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order].astype(np.int64)
        self.q = matrix[order].astype(np.float64)  # games x rank
        self.rank = self.q.shape[1]
        self.alpha = alpha
        self.gram = self.q.T @ self.q  # rank x rank, without the penalty

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``keys`` in the factor table and a mask of those found."""
        if len(self.ids) == 0:
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        pos = np.searchsorted(self.ids, keys)
        pos = np.clip(pos, 0, len(self.ids) - 1)
        found = self.ids[pos] == keys
        return pos, found


def gather_item_factors(factors: DataFrame, alpha: float = ALPHA) -> ItemFactors:
    """Collect item factors ``(item_id, features)`` after checking their size.

    The item side is bounded by the catalog, so this is the one table that is
    brought to the driver and broadcast.
    """
    n = factors.count()
    first = factors.select(F.size("features").alias("r")).first()
    rank = int(first["r"]) if first else 0
    if n * max(rank, 1) > MAX_BROADCAST_VALUES:
        raise ValueError(
            f"{n} item factors of rank {rank} exceed the broadcast limit of {MAX_BROADCAST_VALUES} values"
        )
    pdf = factors.select("item_id", "features").toPandas()
    ids = pdf["item_id"].to_numpy(dtype=np.int64)
    mat = np.array([np.asarray(v, dtype=np.float64) for v in pdf["features"]]) if n else np.zeros((0, rank))
    return ItemFactors(ids, mat.reshape(n, rank), alpha)


def descend(p: np.ndarray, gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """One cyclic coordinate-descent sweep in place over the components, the rows of ``p``; returns how far each value moved."""
    moved = p.copy()
    for t, scale in enumerate(np.diag(gram)):
        if scale > 0:
            step = gram[t] @ p
            step -= rhs[t]
            step /= scale
            p[t] -= np.minimum(step, p[t], out=step)
    moved -= p
    return np.abs(moved, out=moved)


def nnls_batch(gram: np.ndarray, b: np.ndarray, tol: float = 1e-13) -> np.ndarray:
    """Solve min 1/2 p'Gp - b'p subject to p >= 0 for every row of ``b``.

    Cyclic coordinate descent, vectorised across some rows at a time, until no coordinate
    moves by more than ``tol`` relative to the solution, or until the
    optimality conditions hold to 1e-12 of ``b``; then each row is
    polished by solving exactly on its positive set when the KKT conditions
    hold there.  ``gram`` must be positive definite (alpha > 0 makes it so).
    """
    out = np.zeros(b.shape)
    if 0 in b.shape:
        return out
    for i in range(0, len(b), DESCENT_ROWS):
        rhs = np.array(b[i : i + DESCENT_ROWS].T, order="C")
        p = np.zeros(rhs.shape)
        for sweep in count(1):
            if np.max(descend(p, gram, rhs)) <= tol * max(1.0, float(np.max(p))):
                break
            if sweep % 500 == 0:
                grad = gram @ p - rhs
                if np.max(np.abs(np.where(p > 0, grad, np.minimum(grad, 0.0)))) <= 1e-12 * max(1.0, float(np.max(np.abs(rhs)))):
                    break
        out[i : i + DESCENT_ROWS] = p.T
    return _polish(gram, b, out)


def _polish(gram: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    out = p.copy()
    for i in range(p.shape[0]):
        free = p[i] > 0
        if not free.any():
            continue
        try:
            sol = np.linalg.solve(gram[np.ix_(free, free)], b[i, free])
        except np.linalg.LinAlgError:
            continue
        if np.all(sol > 0):
            cand = np.zeros_like(p[i])
            cand[free] = sol
            g = gram @ cand - b[i]
            if np.all(g[~free] >= -1e-12 * max(1.0, float(np.abs(b[i]).max()))):
                out[i] = cand
    return out


def _rhs(keys, vals, items: ItemFactors) -> np.ndarray:
    """b = Q x for each sparse row; games without factors add nothing."""
    b = np.zeros((len(keys), items.rank))
    for row, (k, v) in enumerate(zip(keys, vals)):
        if k is None or len(k) == 0:
            continue
        pos, found = items.lookup(np.asarray(k, dtype=np.int64))
        if found.any():
            b[row] = np.asarray(v, dtype=np.float64)[found] @ items.q[pos[found]]
    return b


def fold_in(rows: DataFrame, items: ItemFactors) -> DataFrame:
    """Non-negative user factors for fixed item factors, for every sparse row.

    ``rows`` holds ``(user_id, keys, vals)``; returns ``(user_id, features)``
    minimising 1/2 |x - pQ|^2 + alpha/2 |p|^2 over p >= 0.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(items)
    gram = items.gram + items.alpha * np.eye(items.rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = bc.value
        for pdf in batches:
            b = _rhs(pdf["keys"], pdf["vals"], factors)
            p = nnls_batch(gram, b)
            yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), "features": list(p)})

    return rows.select("user_id", "keys", "vals").mapInPandas(solve, "user_id long, features array<double>")


def user_rows(long_df: DataFrame) -> DataFrame:
    """Sparse rows ``(user_id, keys, vals, norm)`` of a long ``(user_id, item_id, value)`` table."""
    return sparse_rows(long_df, "user_id", "item_id", "value")


def _slices(pdf: pd.DataFrame, games: int) -> Iterator[pd.DataFrame]:
    """Parts of a batch of users, small enough to hold a score of each user for each of ``games`` games."""
    step = max(1, SCORES_AT_ONCE // max(games, 1))
    for i in range(0, len(pdf), step):
        yield pdf.iloc[i : i + step]


def scores(user_factors: DataFrame, items: ItemFactors) -> DataFrame:
    """Dot product of every user's factors with every item factor row (long form)."""
    spark = user_factors.sparkSession
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(items)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = bc.value
        for pdf in batches:
            n_items = len(factors.ids)
            for part in _slices(pdf, n_items):
                p = np.array([np.asarray(v, dtype=np.float64) for v in part["features"]])
                s = p @ factors.q.T
                yield pd.DataFrame(
                    {
                        "user_id": np.repeat(part["user_id"].to_numpy(dtype=np.int64), n_items),
                        "item_id": np.tile(factors.ids, len(part)),
                        "score": s.reshape(-1),
                    }
                )

    return user_factors.select("user_id", "features").mapInPandas(score, "user_id long, item_id long, score double")


def top_scores(
    rows: DataFrame,
    user_factors: DataFrame,
    items: ItemFactors,
    candidate_ids: np.ndarray,
    n: int,
) -> DataFrame:
    """Top ``n`` candidate games per user by p.q, skipping games in the user's row.

    ``rows`` is ``(user_id, keys)``, the games to skip; ``candidate_ids`` is the
    candidate set (a candidate without factors scores 0).  Ranking is by score
    rounded to 9 decimals descending, then item id ascending.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    cands = np.unique(np.asarray(candidate_ids, dtype=np.int64))
    pos, found = items.lookup(cands)
    cand_q = np.zeros((len(cands), items.rank))
    cand_q[found] = items.q[pos[found]]
    bc = spark.sparkContext.broadcast((cands, cand_q))
    joined = user_factors.select("user_id", "features").join(rows.select("user_id", "keys"), "user_id", "left")

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, q = bc.value
        if len(ids) == 0:
            return
        for part in (part for pdf in batches for part in _slices(pdf, len(ids))):
            out_u, out_r, out_i, out_s = [], [], [], []
            p = np.array([np.asarray(v, dtype=np.float64) for v in part["features"]])
            s = p @ q.T
            for row, (uid, seen) in enumerate(zip(part["user_id"], part["keys"])):
                free = np.ones(len(ids), dtype=bool)
                if seen is not None and len(seen):
                    free[np.isin(ids, np.asarray(seen, dtype=np.int64))] = False
                avail = np.flatnonzero(free)
                key = np.round(s[row, avail], 9)
                if len(avail) > n:
                    # Every game that ties with the n-th best stays, so that ids decide among them.
                    near = key >= np.partition(key, len(key) - n)[len(key) - n]
                    avail, key = avail[near], key[near]
                chosen = avail[np.lexsort((ids[avail], -key))[:n]]
                out_u.extend([uid] * len(chosen))
                out_r.extend(range(1, len(chosen) + 1))
                out_i.extend(ids[chosen].tolist())
                out_s.extend(s[row, chosen].tolist())
            yield pd.DataFrame({"user_id": out_u, "rank": out_r, "item_id": out_i, "score": out_s})

    return joined.mapInPandas(rank, "user_id long, rank long, item_id long, score double")


def reconstruction_error(x_rows: DataFrame, user_factors: DataFrame, items: ItemFactors) -> DataFrame:
    """Frobenius norm of X - PQ over every cell of the zero-filled matrix.

    Uses |X - PQ|^2 = sum x^2 - 2 sum x (p.q) + sum_u p_u' (QQ') p_u, summing
    the first two over stored cells only, so no dense matrix is formed.
    Columns are the users of ``x_rows`` and every game in X or with factors;
    games without factors have q = 0.
    """
    spark = x_rows.sparkSession
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(items)
    joined = x_rows.select("user_id", "keys", "vals").join(user_factors.select("user_id", "features"), "user_id", "left")

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = bc.value
        for pdf in batches:
            sq = cross = quad = 0.0
            for keys, vals, feat in zip(pdf["keys"], pdf["vals"], pdf["features"]):
                v = np.asarray(vals, dtype=np.float64)
                sq += float(v @ v)
                if feat is None:
                    continue
                p = np.asarray(feat, dtype=np.float64)
                pos, found = factors.lookup(np.asarray(keys, dtype=np.int64))
                if found.any():
                    cross += float(v[found] @ (factors.q[pos[found]] @ p))
                quad += float(p @ factors.gram @ p)
            yield pd.DataFrame({"sq": [sq], "cross": [cross], "quad": [quad]})

    sums = joined.mapInPandas(parts, "sq double, cross double, quad double").agg(
        F.sum("sq").alias("sq"), F.sum("cross").alias("cross"), F.sum("quad").alias("quad")
    )
    return sums.select(F.sqrt(F.greatest(F.lit(0.0), F.col("sq") - 2 * F.col("cross") + F.col("quad"))).alias("error"))
