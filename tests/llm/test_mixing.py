"""Mixing: targets by a plain loop, totals near them, equal shards and hypergeometric splits."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import mixing


def plain_targets(sizes, weights):
    """Share the total by weight; whoever is above three times its size stops there, and the rest is shared again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        got = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if got[s] > 3 * sizes[s]]
        if not over:
            return fixed | got
        fixed |= {s: 3 * sizes[s] for s in over}


@pytest.fixture
def docs(spark):
    r = np.random.default_rng(4)
    rows = [(i, " w\tx\n"[: 1 + i % 3] * int(r.integers(0, 200)), s)
            for i, s in enumerate(r.choice(["a", "b", "é", "Z", None, "tiny"], 3000, p=[0.5, 0.2, 0.1, 0.1, 0.09, 0.01]))]
    return spark.createDataFrame(rows + [(None, "one two", "a"), (7, None, "b"), (8, "x y", "a"), (8, "x y", "a"), (9, "", "void")],
                                 "doc_id long, text string, source string")


def test_sizes_targets_and_totals(docs):
    rows = mixing.mixture(docs).select("unit.*", "copies", "size", "source_size", "target", "shards").collect()
    want = Counter()
    for r in docs.collect():
        want[r["source"]] += len((r["text"] or "").encode().split())
    assert {r["source"]: r["source_size"] for r in rows} == dict(want)
    assert sum(r["copies"] for r in rows) == docs.count()
    targets, taken = plain_targets(want, (5, 2, 1)), Counter()
    for r in rows:
        assert np.isclose(r["target"], targets[r["source"]])
        assert len(r["shards"]) <= 3
        taken[r["source"]] += r["size"] * r["copies"] * len(r["shards"])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(2, 0.001 * target), source


def test_same_mix_again_and_as_rows(docs):
    first = mixing.mixture(docs).select("unit", F.size("shards").alias("n"), "copies", "size").collect()
    again = mixing.mixture(docs.repartition(7)).select("unit", F.size("shards").alias("n"), "copies", "size").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    got = Counter((r["doc_id"], r["source"]) for r in mixing.mixed_documents(docs).collect())
    want = Counter()
    for r in first:
        if r["size"]:
            want[r["unit"]["doc_id"], r["unit"]["source"]] += r["n"] * r["copies"]
    assert got == +want


def test_tree_halves_and_keeps_source_shares(spark):
    drawn = spark.range(4000).select(F.struct((F.col("id") % 4 == 0).alias("source")).alias("origin"), F.col("id").alias("block"),
                                     F.lit(0).alias("turn"), F.lit(0).alias("shard"))
    left = defaultdict(list)
    for seed in range(6):
        for r in mixing.split_tree(drawn, 2, seed * 10).groupBy("shard").agg(F.count("*").alias("n"), F.count_if("origin.source").alias("k")).collect():
            assert r["n"] == 1000
            left[r["shard"]].append(r["k"])
    values = np.concatenate(list(left.values()))
    deviation = np.sqrt(1000 * 0.25 * 0.75 * 3000 / 3999)
    assert len(values) == 24 and abs(values - 250).max() < 4.5 * deviation and values.std() > 0.4 * deviation


def test_empty(docs):
    assert mixing.mixture(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.limit(0)).columns == docs.columns
