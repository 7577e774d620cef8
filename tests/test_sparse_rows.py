"""Products of sparse rows and the descent behind the factor model, against plain dense computations."""

from __future__ import annotations

import numpy as np

from ludex.operators.factorization import DESCENT_ROWS, nnls_batch
from ludex.operators.training import _add_transposed, _times


def test_products_of_more_rows_than_are_taken_at_a_time():
    rng = np.random.default_rng(3)
    dense = np.where(rng.random((300, 40)) < 0.2, rng.integers(1, 11, (300, 40)), 0).astype(float)
    dense[:, 0] = 1.0
    row, cols = np.nonzero(dense)
    lengths, vals = np.bincount(row), dense[row, cols]
    right, left = rng.random((40, 5)), rng.random((300, 5))
    np.testing.assert_allclose(_times(cols, vals, lengths, right), dense @ right)
    out = np.ones((40, 5))
    _add_transposed(out, cols, vals, lengths, left)
    np.testing.assert_allclose(out, 1 + dense.T @ left)


def test_best_factors_of_more_rows_than_descend_together():
    rng = np.random.default_rng(4)
    q = rng.random((30, 6))
    gram, b = q.T @ q + 0.01 * np.eye(6), rng.normal(size=(DESCENT_ROWS + 50, 6))
    p = nnls_batch(gram, b)
    slope = p @ gram - b
    assert (p >= 0).all() and (p == 0).any() and (p > 0).any()
    np.testing.assert_allclose(np.where(p > 0, slope, np.minimum(slope, 0)), 0, atol=1e-9)
