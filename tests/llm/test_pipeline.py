"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def made_up_tables(spark, folder, rows):
    """Made-up documents with clashing column names, those with "awful" labelled toxic, and one benchmark passage."""
    docs = spark.createDataFrame(
        [(i, t, s, "en", "a", 1, "b") for i, t, s in rows],
        "doc_id long, text string, source string, lang string, shard string, Slot int, `a.b` string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("awful" in (t or ""))) for i, t, _ in rows if i], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


LEAK = "which of the following made up words stands in no other text of this test"


def test_whole_run(spark, tmp_path):
    # A third is toxic, since the network needs a fair number of examples.
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    rows = [(i, text(i) + (" awful awful awful words" if i % 3 == 0 else ""), "ab"[i % 2]) for i in range(1, 241)]
    rows += [(500, text(1), "a"), (501, text(501) + " " + LEAK, "b"), (2, text(502), "c"), (503, None, "a"), (None, text(504), None)]
    docs = made_up_tables(spark, str(tmp_path), rows)
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "source", "lang", "input_shard", "input_Slot", "a.b", "shard", "slot"]
    found = got.collect()
    ids = {r["doc_id"] for r in found}
    assert not ids & {500, 501, 503} and not any("awful" in r["text"] for r in found)
    assert {r["text"] for r in found} <= {t for _, t, _ in rows}
    assert {r["input_shard"] for r in found} == {"a"} and docs.count() == 245


def test_no_documents(spark, tmp_path):
    made_up_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeats_are_scattered(spark, make_docs):
    docs = make_docs([(i, f"t{i}") for i in range(400) for _ in range(3)])
    got = corpus_pipeline.deal_shards(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in got) == Counter({i: 3 for i in range(400)})
    order = [r["doc_id"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))]
    assert sum(a == b for a, b in zip(order, order[1:])) < 10
    assert max(Counter(r["shard"] for r in got).values()) == 150


def test_drops_copies_that_share_four_fifths(spark, make_docs):
    """Made-up texts of 104 words: 100 shingles, of which the near copy shares 90 and has 10 others (similarity 0.82)."""
    words = [f"w{i}" for i in range(104)]
    near = words[:94] + [f"x{i}" for i in range(10)]
    far = words[:84] + [f"y{i}" for i in range(20)]
    docs = make_docs([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
