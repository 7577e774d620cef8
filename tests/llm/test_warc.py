"""WARC files: exact round trips, revisits, damage, and the merged index against a plain sort."""

from __future__ import annotations

import base64
import hashlib
import heapq
import random

import pytest

from ludex.llm import warc


@pytest.fixture
def pages(spark):
    """Made-up pages with repeated, empty, null and awkward payloads."""
    r = random.Random(1)
    bodies = ["<p>é𝄞</p>", "", None, "a\r\n\r\nWARC/1.1\r\n\r\n", "\n", "x" * 200_000]
    rows = [(i, r.choice(["http://www.B.example/x?q=1", "https://a.example:80/é y", None, "", "http://[bad", f"http://c.example/{i % 9}\n"]),
             r.choice([*bodies, f"page {i}"])) for i in range(300)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize("least, compression", [(0, "gzip"), (3, "none")])
def test_round_trip(spark, pages, monkeypatch, least, compression):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 20)
    got = {r["page_id"]: r for r in warc.merge_index(warc.read_archives(spark, warc.write_archives(pages, least, compression))).collect()}
    rows = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    last = {}
    for i in sorted(rows):
        last[rows[i]] = i
    assert got.keys() == rows.keys()
    for i, raw in rows.items():
        want = last[raw] if len(raw) >= least and last[raw] != i else None
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if want is not None else "response", want)


def test_index_is_in_global_order(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 7)
    index = warc.read_archives(spark, warc.write_archives(pages))
    got = [(r["url_key"], r["time"], r["page_id"]) for r in warc.merge_index(index, 60).collect()]
    assert got == sorted(got, key=lambda x: (x[0].encode(), *x[1:])) and len(got) == 300


def test_loser_tree():
    r = random.Random(0)
    for n in range(12):
        runs = [sorted((r.randrange(50),) for _ in range(r.randrange(9))) for _ in range(n)]
        assert list(warc.LoserTree([iter(x) for x in runs])) == list(heapq.merge(*runs))


def test_damage_is_reported():
    with pytest.raises(ValueError):
        list(warc.records(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"))


def test_empty(spark, pages):
    assert warc.merge_index(warc.read_archives(spark, warc.write_archives(pages.limit(0)))).count() == 0
    repeated = pages.limit(1).union(pages.limit(1))
    assert warc.merge_index(warc.read_archives(spark, warc.write_archives(repeated))).count() == 2
