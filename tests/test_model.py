"""Factor-model jobs against a dense NumPy computation on the smallest data set."""

from __future__ import annotations

import duckdb
import numpy as np

from ludex.operators.training import leading_vectors, nndsvd_start
from ludex.plans import model as model_jobs


def _dense_nnls(gram: np.ndarray, b: np.ndarray, iters: int = 20000) -> np.ndarray:
    """Projected gradient with a 1/L step, run long enough to converge."""
    step = 1.0 / np.linalg.eigvalsh(gram).max()
    p = np.zeros_like(b)
    for _ in range(iters):
        p = np.maximum(0.0, p - step * (gram @ p - b))
    return p


def test_fold_in_and_scores(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {r["user_id"]: np.array(r["features"]) for r in model_jobs.nmf_transform(spark, base).collect()}
    fac = duckdb.sql(f"SELECT item_id, features FROM '{base}/game_factors.parquet'").df()
    q = {int(i): np.array(f) for i, f in zip(fac.item_id, fac.features)}
    mat = np.array(list(q.values()))
    gram = mat.T @ mat + 0.01 * np.eye(mat.shape[1])
    x = duckdb.sql(
        f"SELECT user_id, item_id, SUM(rating) AS v FROM '{base}/game_ratings.parquet' "
        "WHERE rating IS NOT NULL GROUP BY ALL"
    ).df()
    for uid, rows in list(x.groupby("user_id"))[:12]:
        b = sum(v * q[i] for i, v in zip(rows.item_id, rows.v) if i in q)
        want = _dense_nnls(gram, np.asarray(b, dtype=float))
        assert np.allclose(got[uid], want, rtol=1e-4, atol=1e-6)
    recs = model_jobs.recommend_nmf(spark, base).toPandas()
    rated = set(zip(x.user_id, x.item_id))
    assert not any((u, i) in rated for u, i in zip(recs.user_id, recs.item_id))
    for _, g in recs.groupby("user_id"):
        scores = g.sort_values("rank").score.round(9).to_numpy()
        assert np.all(np.diff(scores) <= 1e-12) and len(g) <= 15


def _dense_start(x: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Starting factors of a dense matrix, from the larger sign part of each singular pair."""
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    w, h = np.zeros((len(x), rank)), np.zeros((rank, x.shape[1]))
    w[:, 0], h[0] = np.sqrt(s[0]) * np.abs(u[:, 0]), np.sqrt(s[0]) * np.abs(vt[0])
    for j in range(1, min(rank, len(s))):
        if s[j] < 1e-9:
            continue
        a, b = max(((np.maximum(t * u[:, j], 0), np.maximum(t * vt[j], 0)) for t in (1, -1)),
                   key=lambda p: np.linalg.norm(p[0]) * np.linalg.norm(p[1]))
        size = np.sqrt(s[j] * np.linalg.norm(a) * np.linalg.norm(b))
        w[:, j], h[j] = size * a / np.linalg.norm(a), size * b / np.linalg.norm(b)
    w[w < 1e-6], h[h < 1e-6] = 0, 0
    return w, h


def test_start_of_few_games_keeps_every_component(spark):
    r = np.random.default_rng(4)
    x = np.where(r.random((9, 6)) < 0.7, r.integers(1, 11, (9, 6)), 0).astype(float)
    rows = [(int(u), int(i), float(x[u, i])) for u, i in zip(*np.nonzero(x))]
    got = nndsvd_start(spark.createDataFrame(rows, "user_id long, item_id long, value double")).collect()
    w, h = _dense_start(x, 50)
    assert np.linalg.matrix_rank(x) == 6 and (h[5] > 0).any()
    for side, want in (("user", w), ("item", h.T)):
        found = {a["id"]: a["features"] for a in got if a["side"] == side}
        assert np.allclose([found[k] for k in range(len(want))], want, atol=1e-8), side


def test_start_of_many_games_needs_few_passes():
    """The basis of singular vectors is filled and started again here, also beyond the rank of the matrix."""
    r = np.random.default_rng(5)
    x = np.where(r.random((900, 400)) < 0.05, r.integers(1, 11, (900, 400)), 0) / np.arange(1, 401) ** 0.5
    for matrix, k in ((x, 20), (x[:15], 15), (np.vstack([x[:9]] * 3), 20)):
        gram, passes = matrix.T @ matrix, []
        values, vectors = leading_vectors(lambda v: passes.append(1) or gram @ v, 400, k)
        want = np.linalg.svd(matrix, compute_uv=False)[:k] ** 2
        assert np.allclose(values, want, atol=1e-9 * want[0]) and len(passes) < 60
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-9)
        assert np.allclose(gram @ vectors, vectors * values, atol=1e-9 * want[0])
