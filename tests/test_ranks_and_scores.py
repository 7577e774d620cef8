"""Ranks over split groups, scores in slices, answers for chosen users and requests that arrive in parts."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from ludex.functions.ordering import rank_within
from ludex.operators import extract, factorization, neighbors, recommend
from ludex.sources.tables import read_table
from ludex.streaming import intake


def test_rank_of_a_group_that_spans_partitions(spark):
    rows = [("hot", v) for v in range(70)] + [("a", v) for v in range(3)] + [(None, v) for v in range(12)] + [("z", 0)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = rank_within(df, ["g"], [F.col("v").desc()], rows_per_partition=9).collect()
    sizes = {"hot": 70, "a": 3, None: 12, "z": 1}
    assert len(got) == len(rows)
    assert all(r["rank"] == sizes[r["g"]] - r["v"] for r in got)


def test_top_scores_equal_a_dense_ranking(spark, monkeypatch):
    monkeypatch.setattr(factorization, "SCORES_AT_ONCE", 20)
    r = np.random.default_rng(3)
    ids, q = np.arange(10, 19), r.integers(0, 3, (9, 2)).astype(float)  # small whole numbers give ties
    items = factorization.ItemFactors(ids, q)
    users = {u: r.integers(0, 3, 2).astype(float) for u in range(7)}
    seen = {u: [int(x) for x in r.choice(np.arange(8, 20), size=u + 2, replace=False)] for u in users}
    candidates = np.arange(12, 21)  # two of them have no factors
    factors = spark.createDataFrame([(u, p.tolist()) for u, p in users.items()], "user_id long, features array<double>")
    rows = spark.createDataFrame(list(seen.items()), "user_id long, keys array<long>")
    got = [tuple(x) for x in factorization.top_scores(rows, factors, items, candidates, 3).collect()]
    want = []
    for u, p in users.items():
        score = {int(c): float(p @ q[c - 10]) if c < 19 else 0.0 for c in candidates if c not in seen[u]}
        best = sorted(score, key=lambda c: (-score[c], c))[:3]
        want += [(u, k + 1, c, score[c]) for k, c in enumerate(best)]
    assert sorted(got) == sorted(want)
    assert factorization.scores(factors, items).count() == 7 * 9


def test_chosen_users_get_the_same_answers(spark, data_root):
    base = f"{data_root}/sf0.001"
    ratings, members, games, factors = (read_table(spark, base, t) for t in ("game_ratings", "members", "games", "game_factors"))
    few = ratings.select("user_id").distinct().orderBy("user_id").limit(3)
    ids = [r["user_id"] for r in few.collect()]
    for answer in (lambda u: neighbors.cosine_neighbors(ratings, members, users=u),
                   lambda u: recommend.recommend_nmf(ratings, games, factors, users=u)):
        key = lambda df: sorted((r["user_id"], r["rank"], r[1]) for r in df.select("user_id", "rank", df.columns[1]).collect())
        assert key(answer(few)) == key(answer(None).where(F.col("user_id").isin(ids)))


def test_request_split_over_batches_gets_one_full_answer(spark, data_root):
    base = f"{data_root}/sf0.001"
    requests, games, factors = (read_table(spark, base, t) for t in ("new_user_requests", "games", "game_factors"))
    source, run = tempfile.mkdtemp(prefix="reports-src-"), tempfile.mkdtemp(prefix="reports-run-")
    once = requests.dropDuplicates(["request_id", "slot"]).checkpoint()
    for part in (0, 1):
        once.where(F.col("slot") % 2 == part).coalesce(1).write.parquet(f"{source}/part{part}")
    want = sorted(map(repr, recommend.new_user_report(once, games, factors).collect()))
    for attempt in ("first", "again"):
        stream = spark.readStream.schema(once.schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/part*")
        intake.start_new_user_reports(stream, games, factors, f"{run}/out", f"{run}/{attempt}").awaitTermination()
        assert sorted(map(repr, intake.read_new_user_reports(spark, f"{run}/out").collect())) == want


def test_bodies_are_parsed_once_and_must_end_with_their_root(spark):
    body = '<?xml version="1.0"?>\n<items><item type="boardgame" id="7"><comments page="1" totalitems="1">' \
           '<comment username="ann" rating="8" value="fine"/></comments></item></items>'
    ends = ["", " \n<!-- bye --> ", "junk", "<more/>"]
    rows = [(i, 1, 1, 200, body + end) for i, end in enumerate(ends)]
    df = spark.createDataFrame(rows, "fetch_seq long, batch_id long, page long, status int, xml string")
    ratings = extract.extract_ratings(df)
    assert sorted(r["fetch_seq"] for r in ratings.collect()) == [0, 1]
    plan = ratings._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("from_xml(") + plan.count("xmltostructs(") == 1
