"""Text measures against plain Python, and verdicts of the rule model on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from ludex.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def made_up_rows():
    """Random made-up texts, a fifth of them loops, symbol soup, shouting or repeated lines."""
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdeéfgh𝄞") for _ in range(r.randrange(2, 9)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(r.randrange(60, 200))]
        text = " ".join(words) + "."
        if i % 20 == 0:
            text = " ".join(w + "***" for w in words)
        elif i % 20 == 5:
            text = " ".join(words[:9] * 20)
        elif i % 20 == 10:
            text = (" ".join(words[:7]) + " \n") * 12
        elif i % 20 == 15:
            text = text.upper() + " & |" * 40
        rows.append((i, text))
    odd = [None, "", " \n\t", "a", "a b c d e f g h", "x " * 9, "x " * 30, "a\n a\na\r\na\n\n\n", "y\x0bz", "v" * 50_000]
    return rows, [(1000 + i, t) for i, t in enumerate(odd)]


def test_measures_and_verdicts(make_docs):
    rows, odd = made_up_rows()
    got = {r["doc_id"]: r for r in quality.quality_verdicts(make_docs(rows + odd)).collect()}
    for i, t in rows + odd:
        r, want = got[i], plain_measures(t)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, (i, t)
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["base_failed"] and r["kept"]) and 0 <= r["quality"] <= 1
    wrong = [i for i, _ in rows if got[i]["kept"] != bool(i % 5)]
    assert not [i for i in wrong if i % 5], "clean texts stay"
    assert len(wrong) < 30
    assert quality.quality_verdicts(make_docs([])).count() == 0


def test_a_rule_that_good_texts_often_fail_does_not_reject_them(spark):
    """Made-up votes: good texts fail ``picky`` in one of 12 cases; each kind of bad text fails two rules of its own."""
    r = random.Random(8)
    rules = ["picky", "a", "b", "c", "d"]
    seen = Counter()
    for _ in range(20_000):
        bad = r.random() < 0.12 and r.choice([("a", "b"), ("c", "d"), ("a", "d")])
        odds = [1 / 12, *(0.95 if bad and x in bad else 0.004 for x in rules[1:])]
        seen[tuple(int(r.random() >= p) if r.random() < 0.98 else None for p in odds)] += 1
    patterns = spark.createDataFrame([(*v, n) for v, n in seen.items()], ", ".join(f"{x} int" for x in rules) + ", n long")
    model, prior = quality.estimate_rules(patterns, rules)
    # Good texts that fail one of the strict rules by chance (1.4 % of all) count as bad.
    assert abs(prior - 0.865) < 0.02 and abs(model["picky"][0] - 11 / 12) < 0.02
    scored = patterns.withColumn("p", quality._probability(quality._log_odds(model, prior)))
    p = {tuple(x[:5]): x["p"] for x in scored.collect()}
    assert p[0, 1, 1, 1, 1] > 0.9
    assert max(p[1, 0, 0, 1, 1], p[1, 1, 1, 0, 0], p[1, 0, 1, 1, 0]) < 0.1
