"""Values that must survive storage and counting: white space in CSV files, huge numbers, page counts, run records."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from ludex.functions.text import parse_decimal
from ludex.operators.training import fit_nmf, nndsvd_start
from ludex.sources import csv_files
from ludex.streaming.progress import progress_view


def test_csv_keeps_every_value(spark, tmp_path):
    """Made-up names and comments with white space, quotes, line ends, blanks and nulls."""
    values = [" ann ", "\tb\n", 'say "hi", ok', "", None, " ", "NA", "a\\b"]
    rows = [(i, a, "7", b) for i, (a, b) in enumerate((a, b) for a in values for b in values)]
    log = spark.createDataFrame(rows, "item_id long, user_name string, rating string, comment string")
    path = str(tmp_path / "log")
    csv_files.append_rating_log(log, path)
    csv_files.append_rating_log(log, path)
    assert sorted(map(repr, csv_files.read_rating_log_csv(spark, path).select(log.columns).collect())) == sorted(
        map(repr, log.union(log).collect()))
    csv_files.write_snapshot(log, str(tmp_path / "snapshot"))
    again = csv_files.read_snapshot(spark, str(tmp_path / "snapshot"), "item_id long, user_name string, rating string, comment string")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, log.collect()))


def test_infinite_numbers_are_null(spark):
    got = spark.createDataFrame([("1e999",), ("-1e999",), (" 7.5 ",)], "x string").select(parse_decimal(F.col("x"))).collect()
    assert [r[0] for r in got] == [None, None, 7.5]


def test_pages_beyond_the_expected_ones_count_as_done(spark):
    state = spark.sql("SELECT 1L AS batch_id, CAST(NULL AS bigint) AS t, array(2) AS done, 0L AS failed_fetches, now() AS last_fetched_at")
    row = progress_view(state).first()
    assert (row["expected_pages"], row["done_pages"], row["owed_pages"]) == (1, 1, 1)


def test_fit_without_arrow(spark):
    r = np.random.default_rng(0)
    rows = [(int(u), int(i), float(r.integers(1, 10))) for u in range(60) for i in r.choice(55, 20, replace=False)]
    x = spark.createDataFrame(rows, "user_id long, item_id long, value double")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        start = nndsvd_start(x).checkpoint()
        dense = np.zeros((60, 55))
        for u, i, v in rows:
            dense[u, i] = v
        costs = []
        for sweeps in (1, 3):
            users, items, _ = fit_nmf(x, start, max_iter=sweeps)
            w, h = np.zeros((60, 50)), np.zeros((55, 50))
            for table, out, key in ((users, w, "user_id"), (items, h, "item_id")):
                for row in table.collect():
                    out[row[key]] = row["features"]
            costs.append(((dense - w @ h.T) ** 2).sum() + 0.01 * ((w**2).sum() + (h**2).sum()))
        assert costs[1] <= costs[0] < (dense**2).sum()
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")


def test_fit_never_rises_and_ends_at_its_tolerance(spark):
    r = np.random.default_rng(1)
    rows = [(int(u), int(i), float(r.integers(1, 10))) for u in range(80) for i in r.choice(60, 12, replace=False)]
    x = spark.createDataFrame(rows, "user_id long, item_id long, value double").repartition(3)
    users, items, history = fit_nmf(x, nndsvd_start(x, rank=5).checkpoint(), tol=1e-3)
    costs, left = zip(*history)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))
    assert left[-1] <= 1e-3 < min(left[:-1]) and len(history) < 600
    dense, w, h = np.zeros((80, 60)), np.zeros((80, 5)), np.zeros((60, 5))
    for u, i, v in rows:
        dense[u, i] = v
    for table, out, key in ((users, w, "user_id"), (items, h, "item_id")):
        for row in table.collect():
            out[row[key]] = row["features"]
    cost = (((dense - w @ h.T) ** 2).sum() + 0.01 * ((w**2).sum() + (h**2).sum())) / 2
    assert np.isclose(cost, costs[-1], rtol=1e-6)


def test_fit_of_no_ratings(spark):
    x = spark.createDataFrame([], "user_id long, item_id long, value double")
    users, items, history = fit_nmf(x, nndsvd_start(x))
    assert users.count() == items.count() == len(history) == 0
