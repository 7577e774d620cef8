"""Ring shards: equal counts, gapless slots, clockwise overflow and limited movement."""

from __future__ import annotations

from collections import Counter

from ludex.llm import sharding


def test_equal_counts_and_gapless_slots(make_docs):
    rows = [(i * 13, f"t{i}") for i in range(1003)] + [(None, None), (None, "a"), (None, "a"), (5, "b"), (5, "b"), (5, None)]
    got = sharding.assign_shards(make_docs(rows)).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [126] * 7 + [127]
    assert Counter((r["row"]["doc_id"], r["row"]["text"]) for r in got) == Counter(rows)
    again = sharding.assign_shards(make_docs(rows[::-1])).collect()
    assert Counter(map(repr, got)) == Counter(map(repr, again))
    assert sharding.assign_shards(make_docs([])).count() == 0
    assert sharding.assign_shards(make_docs([(1, "a")])).count() == 1


def test_overflow_goes_clockwise():
    points = [(10, 0), (20, 1), (30, 2)]
    got = list(sharding.allot({5: 4, 15: 1, 35: 1}, points, 3))
    assert [(r["cell"], r["low"], r["high"], r["shard"]) for r in got] == [
        (5, 1, 2, 0), (5, 3, 4, 1), (15, 1, 1, 2), (35, 1, 1, 2)]


def test_few_rows_move(make_docs):
    place = lambda n: {r["row"]["doc_id"]: r["shard"] for r in sharding.assign_shards(make_docs([(i, "x") for i in range(n)])).collect()}
    small, large = place(4000), place(4040)
    assert sum(small[i] != large[i] for i in small) < 0.1 * len(small)
