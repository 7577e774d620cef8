"""Fitting the factor model: NNDSVD start and accelerated alternating descent.

Start (Boutsidis and Gallopoulos 2008): the leading singular triplets of the
zero-filled matrix come from block Lanczos steps, each of them one pass over the stored
ratings for 50 vectors at a time; only the game-side vectors, bounded by the
catalog, reach the driver.  Each component keeps the stronger of the positive and
negative parts of its singular vectors.

Fit: 1/2 |X - WH|^2 + alpha/2 (|W|^2 + |H|^2) is minimised by coordinate
descent (Cichocki and Phan 2009) on each side in turn.  For a given H every
user's best factors follow from that user's ratings alone, so a sweep is one
pass over the stored ratings: each task solves its users and returns only its
sums of X'W and W'W.  H is then improved from those sums and extrapolated along
its last step (Ang and Gillis 2019), which halves the number of sweeps.  Nothing
on the user side is carried from sweep to sweep, so there is no state to
checkpoint and a lost executor costs the repeat of its tasks in one sweep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.ordering import number_rows
from ludex.operators.blocked import sparse_rows
from ludex.operators.factorization import ALPHA, DESCENT_ROWS, MAX_BROADCAST_VALUES, RANK, ItemFactors, descend, fold_in, user_rows
from ludex.session import ensure_checkpoint_dir, ensure_importable

#: Descent sweeps over the item factors for each pass over the ratings.
ITEM_SWEEPS = 5
#: Ratings that a task takes in a sweep, at most.
TASK_RATINGS = 1 << 20
#: Games whose sums travel in one row.
GAME_BLOCK = 1024
#: Blocks of vectors in the basis in which singular vectors are sought.
BASIS_BLOCKS = 6


def _indexed(x: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Rating rows with dense game indexes, the index table and the game count."""
    items = number_rows(x.select("item_id").distinct(), [F.col("item_id").asc()], name="col")
    n = items.count()
    if n * RANK > MAX_BROADCAST_VALUES:
        raise ValueError(f"{n} games are too many for the game-side factors to be broadcast")
    return x.join(F.broadcast(items), "item_id"), items, n


def _flat(pdf: pd.DataFrame, users: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Game indexes, values and lengths of the sparse rows of some users after another."""
    for i in range(0, len(pdf), users):
        keys, vals = pdf["keys"].iloc[i : i + users], pdf["vals"].iloc[i : i + users]
        yield np.concatenate(list(keys)), np.concatenate(list(vals)), np.array([len(k) for k in keys])


def _few(lengths: np.ndarray, rows: int = 128) -> Iterator[tuple[slice, slice]]:
    """A few sparse rows after another, so that what is made of their entries stays in the processor's cache; and these entries."""
    ends = np.append(0, np.cumsum(lengths))
    for i in range(0, len(lengths), rows):
        yield slice(i, i + rows), slice(ends[i], ends[min(i + rows, len(lengths))])


def _times(cols: np.ndarray, vals: np.ndarray, lengths: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Sparse rows times ``v``."""
    out = np.empty((len(lengths), v.shape[1]))
    for rows, part in _few(lengths):
        made = v[cols[part]]
        made *= vals[part, None]
        np.add.reduceat(made, np.cumsum(lengths[rows]) - lengths[rows], axis=0, out=out[rows])
    return out


def _add_transposed(out: np.ndarray, cols: np.ndarray, vals: np.ndarray, lengths: np.ndarray, made: np.ndarray) -> None:
    """Add the transposed sparse rows times ``made``, which has a row for each of them, to ``out``."""
    for rows, part in _few(lengths):
        order = np.argsort(cols[part], kind="stable")
        games, first = np.unique(cols[part][order], return_index=True)
        owner = np.repeat(np.arange(rows.start, rows.start + len(lengths[rows])), lengths[rows])[order]
        each = made[owner]
        each *= vals[part][order, None]
        out[games] += np.add.reduceat(each, first, axis=0)


def _summed(rows: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, Iterator], None]) -> np.ndarray:
    """The sum over all tasks of what ``add`` puts into an array of ``shape`` for the sparse ``rows``, in one pass over them.

    ``add`` gets the array and the parts that ``_flat`` gives.  Tasks return their arrays by blocks of games.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = np.zeros(shape)
        add(out, (part for pdf in batches for part in _flat(pdf)))
        for at in range(0, len(out), GAME_BLOCK):
            if out[at : at + GAME_BLOCK].any():
                yield pd.DataFrame({"at": [at], "part": [out[at : at + GAME_BLOCK].tobytes()]})

    def total_of(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part) for part in parts["part"])
        return pd.DataFrame({"at": parts["at"].iloc[:1], "part": [total.tobytes()]})

    schema = "at long, part binary"
    total = np.zeros(shape)
    for row in rows.select("keys", "vals").mapInPandas(sums, schema).groupBy("at").applyInPandas(total_of, schema).collect():
        total[row["at"] : row["at"] + GAME_BLOCK] = np.frombuffer(row["part"]).reshape(-1, shape[1])
    return total


def _gram_times(rows: DataFrame, v: np.ndarray) -> np.ndarray:
    """X'X times the columns of ``v`` in one pass over the sparse ``rows`` of X."""
    shared = rows.sparkSession.sparkContext.broadcast(v)

    def add(out: np.ndarray, parts: Iterator) -> None:
        for cols, vals, lengths in parts:
            _add_transposed(out, cols, vals, lengths, _times(cols, vals, lengths, shared.value))

    total = _summed(rows, v.shape, add)
    shared.destroy()
    return total


def leading_vectors(times: Callable[[np.ndarray], np.ndarray], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric n x n matrix, given by its product ``times``, and their vectors.

    Block Lanczos with restarts: each product takes a block of k vectors, and when the basis is full, its best vectors stay.
    """
    most = BASIS_BLOCKS * k
    if n <= most:
        values, vectors = np.linalg.eigh(times(np.eye(n)))
        return values[::-1][:k], vectors[:, ::-1][:, :k]
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((n, k)))[0]
    basis, inner = np.empty((n, 0)), np.empty((0, 0))
    while True:
        image = times(block)
        basis = np.hstack([basis, block])
        column = basis.T @ image
        inner = np.block([[inner, column[:-k]], [column[:-k].T, (column[-k:] + column[-k:].T) / 2]])
        image -= basis @ column
        image -= basis @ (basis.T @ image)
        block, link = np.linalg.qr(image)
        values, turn = np.linalg.eigh(inner)
        values, turn = values[::-1], turn[:, ::-1]
        left = np.linalg.norm(link @ turn[-k:, :k], axis=0)
        if (left <= np.maximum(1e-10 * values[:k], 1e-13 * values[0])).all():
            return values[:k], basis @ turn[:, :k]
        if basis.shape[1] + k > min(most, n):
            keep = min(most, n) // 2
            basis, inner = basis @ turn[:, :keep], np.diag(values[:keep])
        # Vectors that have nothing new left are replaced by others outside the basis.
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]


def nndsvd_start(x: DataFrame, rank: int = RANK) -> DataFrame:
    """NNDSVD starting factors of the zero-filled matrix ``x`` (user_id, item_id, value).

    Returns ``(side, id, features)`` with side 'user' (W rows) and 'item' (H
    columns); entries below 1e-6 are 0.  Components beyond the matrix rank
    are zero.  An empty ``x`` gives no rows.
    """
    spark = x.sparkSession
    ensure_importable(spark)
    ensure_checkpoint_dir(spark)
    cells, items, n = _indexed(x)
    rows = sparse_rows(cells, "user_id", "col", "value").select("user_id", "keys", "vals").checkpoint()
    m = rows.count()
    if m == 0:
        return spark.createDataFrame([], "side string, id long, features array<double>")
    squares, v = leading_vectors(lambda block: _gram_times(rows, block), n, min(rank, n, m))
    # Smaller ones are what rounding leaves of zeros.
    k = max(1, int((squares > 1e-13 * squares[0]).sum()))
    s, v = np.sqrt(np.maximum(squares[:k], 0.0)), v[:, :k]
    right = spark.sparkContext.broadcast(v / np.where(s > 0, s, 1.0))

    def left_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            made = [_times(*part, right.value) for part in _flat(pdf)]
            if made:
                yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), "u": list(np.concatenate(made))})

    u_rows = rows.mapInPandas(left_vectors, "user_id long, u array<double>")
    # Norms of the positive and negative parts of every left singular vector.
    sums = u_rows.select(
        F.posexplode("u").alias("j", "val")
    ).groupBy("j").agg(
        F.sum(F.when(F.col("val") > 0, F.col("val") * F.col("val")).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col("val") < 0, F.col("val") * F.col("val")).otherwise(0.0)).alias("neg"),
    ).toPandas().set_index("j").sort_index()
    up = np.sqrt(sums["pos"].to_numpy())
    un = np.sqrt(sums["neg"].to_numpy())
    vp = np.sqrt((np.maximum(v, 0) ** 2).sum(axis=0))
    vn = np.sqrt((np.maximum(-v, 0) ** 2).sum(axis=0))
    use_pos = up * vp >= un * vn
    mags = np.where(use_pos, up * vp, un * vn)
    a_norm = np.where(use_pos, up, un)
    b_norm = np.where(use_pos, vp, vn)
    coef_w = np.zeros(k)
    coef_h = np.zeros(k)
    for j in range(k):
        if j == 0:
            continue
        if mags[j] > 0:
            coef_w[j] = np.sqrt(s[j] * mags[j]) / a_norm[j]
            coef_h[j] = np.sqrt(s[j] * mags[j]) / b_norm[j]
    h = np.zeros((n, rank))
    h[:, 0] = np.sqrt(s[0]) * np.abs(v[:, 0])
    for j in range(1, k):
        part = np.maximum(v[:, j], 0) if use_pos[j] else np.maximum(-v[:, j], 0)
        h[:, j] = coef_h[j] * part
    h[h < 1e-6] = 0.0
    bc = spark.sparkContext.broadcast((np.sqrt(s[0]), coef_w, use_pos, k, rank))

    def w_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s0, cw, pos, kk, r = bc.value
        for pdf in batches:
            feats = []
            for uvec in pdf["u"]:
                uu = np.asarray(uvec, dtype=np.float64)
                w = np.zeros(r)
                w[0] = s0 * abs(uu[0])
                for j in range(1, kk):
                    w[j] = cw[j] * (max(uu[j], 0.0) if pos[j] else max(-uu[j], 0.0))
                w[w < 1e-6] = 0.0
                feats.append(w)
            yield pd.DataFrame({"user_id": pdf["user_id"], "features": feats})

    w = u_rows.mapInPandas(w_rows, "user_id long, features array<double>")
    item_pdf = items.toPandas().sort_values("col")
    h_df = spark.createDataFrame(
        pd.DataFrame({"id": item_pdf["item_id"].to_numpy(), "features": h[item_pdf["col"].to_numpy()].tolist()}),
        "id long, features array<double>",
    )
    return w.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features").unionByName(
        h_df.select(F.lit("item").alias("side"), "id", "features")
    )


def _descended(factors: np.ndarray, gram: np.ndarray, rhs: np.ndarray, sweeps: int | None = None) -> np.ndarray:
    """Non-negative ``factors`` after some descent sweeps, or when a ten-millionth of the first violation is left."""
    out = np.empty_like(factors)
    for i in range(0, len(factors), DESCENT_ROWS):
        p, b = (np.array(side[i : i + DESCENT_ROWS].T, order="C") for side in (factors, rhs))
        first = None
        for _ in count() if sweeps is None else range(sweeps):
            violation = float(np.diag(gram) @ descend(p, gram, b).sum(axis=1))
            first = violation if first is None else first
            if violation <= 1e-7 * first and sweeps is None:
                break
        out[i : i + DESCENT_ROWS] = p.T
    return out


def _item_sums(rows: DataFrame, ids: np.ndarray, h: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """X'W and W'W for the best W given ``h``, in one pass over the users' ratings."""
    n, r = h.shape
    shared = rows.sparkSession.sparkContext.broadcast((ids, h))

    def add(out: np.ndarray, parts: Iterator) -> None:
        item_ids, hh = shared.value
        gram = hh.T @ hh + alpha * np.eye(r)
        for keys, vals, lengths in parts:
            cols = np.searchsorted(item_ids, keys)
            rhs = _times(cols, vals, lengths, hh)
            w = _descended(np.zeros_like(rhs), gram, rhs)
            _add_transposed(out, cols, vals, lengths, w)
            out[n:] += w.T @ w

    total = _summed(rows, (n + r, r), add)
    shared.destroy()
    return total[:n], total[n:]


def fit_nmf(
    x: DataFrame,
    start: DataFrame,
    alpha: float = ALPHA,
    max_iter: int = 600,
    tol: float = 1e-4,
) -> tuple[DataFrame, DataFrame, list[tuple[float, float]]]:
    """Non-negative factors of the zero-filled ``x`` (user_id, item_id, value), from the item side of ``start``.

    Ends when the projected gradient has fallen to ``tol`` of its first value,
    or after ``max_iter`` sweeps.  Returns the user factors ``(user_id,
    features)``, the item factors ``(item_id, features)`` and, for each sweep
    that was kept, the objective and the share of the first projected gradient
    that is left.  A sweep whose extrapolation raised the objective is undone,
    so the objective never rises.  An empty ``x`` gives empty factors.
    """
    spark = x.sparkSession
    ensure_importable(spark)
    ensure_checkpoint_dir(spark)
    h_pdf = start.where(F.col("side") == "item").select("id", "features").toPandas().sort_values("id")
    ids = h_pdf["id"].to_numpy(dtype=np.int64)
    h = np.array([np.asarray(f, dtype=np.float64) for f in h_pdf["features"]]) if len(ids) else np.zeros((0, RANK))
    # Every sweep runs all tasks, so that their number suits the cores.
    cores = spark.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-x.count() // (cores * TASK_RATINGS)))
    rows = user_rows(x).select("user_id", "keys", "vals").repartition(tasks).checkpoint()
    squares = rows.select(F.sum(F.aggregate("vals", F.lit(0.0), lambda acc, v: acc + v * v))).first()[0] or 0.0

    history: list[tuple[float, float]] = []
    reached = best = h  # the last descent step, and the factors with the lowest objective so far
    push, most, stepped_out, first = 0.5, 1.0, False, None
    for _ in range(max_iter if len(ids) else 0):
        xtw, wtw = _item_sums(rows, ids, h, alpha)
        fit = squares - 2 * np.sum(xtw * h) + np.sum(wtw * (h.T @ h))
        objective = float(fit + alpha * (np.trace(wtw) + np.sum(h * h))) / 2
        if stepped_out and objective > history[-1][0]:
            h, most, push, stepped_out = reached, push, push / 2, False
            continue
        gram = wtw + alpha * np.eye(h.shape[1])
        slope = h @ gram - xtw
        violation = float(np.abs(np.where(h == 0, np.minimum(slope, 0.0), slope)).sum())
        first = violation if first is None else first
        best = h
        history.append((objective, violation / first if first else 0.0))
        if violation <= tol * first:
            break
        lower = _descended(h, gram, xtw, ITEM_SWEEPS)
        stepped_out = len(history) > 1
        h = np.maximum(0.0, lower + push * (lower - reached)) if stepped_out else lower
        reached = lower
        push, most = min(most, push * 1.05), min(1.0, most * 1.01)
    items = spark.createDataFrame(
        pd.DataFrame({"item_id": ids, "features": best.tolist()}), "item_id long, features array<double>")
    return fold_in(rows, ItemFactors(ids, best, alpha)), items, history
