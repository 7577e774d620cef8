"""Property checks: numbering under repartitioning, NNLS optimality, fuzzy bound."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludex.functions.fuzzy import TitleIndex, normalise, weighted_ratio_normalised
from ludex.functions.ordering import number_rows, rank_within
from ludex.operators.factorization import nnls_batch


def test_numbering_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    a = number_rows(df.repartition(7), [F.col("k").asc(), F.col("id").asc()], rows_per_partition=400)
    b = number_rows(df.repartition(2), [F.col("k").asc(), F.col("id").asc()], rows_per_partition=1000)
    assert sorted(map(tuple, a.select("id", "row_number").collect())) == sorted(map(tuple, b.select("id", "row_number").collect()))
    nums = sorted(r[0] for r in a.select("row_number").collect())
    assert nums == list(range(5000))


def test_rank_within_hot_group(spark):
    # One group holds most rows: ranks must still run 1..n inside it.
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 5 + 1).alias("g"), F.col("id"))
    ranked = rank_within(df, ["g"], [F.col("id").desc()], rows_per_partition=300)
    hot = sorted(r[0] for r in ranked.where("g = 0").select("rank").collect())
    assert hot == list(range(1, 2001))


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=10_000))
def test_nnls_kkt(r, seed):
    rng = np.random.default_rng(seed)
    q = np.abs(rng.standard_normal((r, 12)))
    gram = q @ q.T + 0.01 * np.eye(r)
    b = rng.standard_normal((5, r)) * 3
    p = nnls_batch(gram, b)
    assert (p >= 0).all()
    grad = p @ gram - b
    assert np.all(np.abs(grad[p > 1e-9]) < 1e-6)
    assert np.all(grad[p <= 1e-9] > -1e-6)


TITLES = ["Everdell", "Ra", "Cabo", "Railroad Ink", "Deck & Sail", "The Castles of Burgundy", "Ra: The Dice Game"]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="abcdefgh RaEvdl&:", min_size=0, max_size=14))
def test_title_search_is_exact(query):
    index = TitleIndex(TITLES)
    q = normalise(query)
    scores = [weighted_ratio_normalised(q, t) for t in index.norm]
    i, s = index.best(query)
    assert s == max(scores)
    assert i == scores.index(max(scores))
    assert np.all(np.array(scores) <= index.upper_bounds(q))
