"""License notices against a plain search for word pairs."""

from __future__ import annotations

import random

from ludex.llm import license_scan


def test_finds_every_planted_notice(make_docs):
    """Made-up texts with one notice each, at any place, in another case or with one word changed."""
    r = random.Random(9)
    word = lambda: "".join(r.choice("abcdef") for _ in range(5))
    names, rows, want = list(license_scan.NOTICES), [], {}
    for i in range(300):
        text = [word() for _ in range(r.randrange(200))]
        if i % 3:
            name = names[i % len(names)]
            notice = license_scan.NOTICES[name].split()
            if len(notice) > 15:
                notice[r.randrange(len(notice))] = word()
            k = r.randrange(len(text) + 1)
            text[k:k] = [w.upper() if i % 2 else w for w in notice[:-1]] + [notice[-1] + "."]
            want[i] = name
        rows.append((i, r.choice([" ", "\n"]).join(text)))
    found = license_scan.find_licenses(make_docs(rows)).collect()
    assert sorted((x["doc_id"], x["license"]) for x in found) == sorted(want.items())


def test_keeps_notices_side_by_side(make_docs):
    """Made-up texts with two notices in a row, at every place of a window."""
    notices, rows, want = license_scan.NOTICES, [], set()
    both = [("MIT", "Apache-2.0"), ("CC-BY-4.0", "MIT"), ("GPL-2.0", "GPL-3.0"), ("MIT", "All-rights-reserved")]
    for i in range(4 * 24):
        pair = both[i % 4]
        rows.append((i, "filler " * (i // 4) + ". ".join(notices[name] for name in pair) + ". The end"))
        want |= {(i, name) for name in pair}
    found = license_scan.find_licenses(make_docs(rows)).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == want


def test_finds_short_notices_anywhere(make_docs):
    """Made-up texts of random words around a notice of three words."""
    r = random.Random(4)
    some = lambda: " ".join("".join(r.choice("abcdef") for _ in range(5)) for _ in range(r.randrange(60)))
    rows = [(i, f"{some()} All rights reserved. {some()}") for i in range(400)]
    found = license_scan.find_licenses(make_docs(rows)).collect()
    assert sorted((x["doc_id"], x["license"]) for x in found) == [(i, "All-rights-reserved") for i in range(400)]


def test_odd_rows(make_docs):
    notice = license_scan.NOTICES["MIT"]
    rows = [(1, None), (2, ""), (3, "..."), (4, "license"), (None, notice), (5, notice), (5, notice), (6, "a " * 40_000 + notice)]
    got = license_scan.find_licenses(make_docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["license"]) for r in got) == [(0, "MIT"), (5, "MIT"), (6, "MIT")]
    assert license_scan.find_licenses(make_docs([])).count() == 0
