"""Character language models: probabilities against a dictionary version, and accuracy on held-out texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from ludex.llm import language_id as li


def plain_probability(counts, run):
    """Interpolated Kneser-Ney over tuples, straight from its definition."""
    levels = {4: counts}
    for n in (3, 2, 1):
        levels[n] = Counter(r[1:] for r in levels[n + 1])

    def p(run):
        if not run:
            return 1 / 256
        same = {r: c for r, c in levels[len(run)].items() if r[:-1] == run[:-1]}
        if not same:
            return p(run[1:])
        total = sum(same.values())
        return max(same.get(run, 0) - 0.75, 0) / total + 0.75 * len(same) / total * p(run[1:])
    return p(run)


def test_probabilities_equal_the_definition():
    codes, _ = li.letter_runs(["banana bandana", None, "", "Ananas! éta"])
    runs, n = np.unique(codes, return_counts=True)
    model = li.KneserNey(runs.astype(np.int64), n)
    unpack = lambda c: tuple(int(c) >> 8 * k & 255 for k in (3, 2, 1, 0))
    counts = {unpack(r): int(c) for r, c in zip(runs, n)}
    asked = np.concatenate([runs, np.frombuffer(b"anabnannzzzz", dtype=">u4").astype(np.uint32)])
    assert np.allclose(model.probability(asked), [plain_probability(counts, unpack(a)) for a in asked])
    context = np.uint32(int.from_bytes(b"ana\0", "big"))
    assert np.isclose(model.probability(context + np.arange(256, dtype=np.uint32)).sum(), 1)


def test_runs_stay_in_their_text():
    codes, n = li.letter_runs(["ab", None, "..", "a\0b", "c"])
    assert n.tolist() == [3, 0, 0, 4, 2]
    assert codes[:3].tolist() == [int.from_bytes(x, "big") for x in (b"   a", b"  ab", b" ab ")]


def test_held_out_accuracy(spark, make_docs):
    r = random.Random(2)
    parts = {"xx": ["the", "ing", "er", "on"], "yy": ["ñe", "os", "la", "er"], "zz": ["ский", "по", "на", "er"]}
    text = lambda l, n: " ".join("".join(r.choice(parts[l]) for _ in range(r.randrange(1, 4))) for _ in range(n))
    rows = [(i, text(l, r.choice([3, 30, 200])), l) for i, l in enumerate(r.choices(list(parts), k=400))]
    known = spark.createDataFrame([(t, l) for i, t, l in rows if i % 4] + [(None, "xx"), ("abc", None)], "text string, lang string")
    extra = [(900, None), (901, ""), (902, "12 %"), (None, "the"), (903, "qqq jjj wqw " * 30)]
    got = {x["doc_id"]: x for x in li.identify_languages(make_docs([(i, t) for i, t, _ in rows] + extra), known).collect()}
    assert len(got) == 405
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert not got[903]["accepted"] and 0 <= got[903]["score"] <= 1
    assert np.mean([got[i]["lang_pred"] == l for i, _, l in rows if i % 4 == 0]) > 0.97
    nothing = li.identify_languages(make_docs([(1, "a")]), known.limit(0)).collect()
    assert nothing[0]["lang_pred"] == "und"
    assert li.identify_languages(make_docs([]), known).count() == 0


def test_every_labelled_text_calibrates_the_scores(spark):
    r = random.Random(3)
    # More texts than one batch of a task, nearly all of them different.
    word = lambda letters: "".join(r.choice(letters) for _ in range(r.randrange(2, 9)))
    rows = [(" ".join(word(x) for _ in range(4)), lang) for _ in range(1200) for lang, x in (("xx", "abcde"), ("yy", "cdefgh"))]
    models = {}
    for lang in ("xx", "yy"):
        runs, n = np.unique(li.letter_runs([t for t, x in rows if x == lang])[0], return_counts=True)
        models[lang] = li.KneserNey(runs.astype(np.int64), n)
    model = li.Languages(models)
    heat, highest = li.calibrate(spark.createDataFrame([*rows, ("12", "xx")], "text string, lang string"), spark.sparkContext.broadcast(model))
    entropy, own = model.entropies([t for t, _ in rows])[0], np.array([lang == "yy" for _, lang in rows]).astype(int)
    mine = entropy[np.arange(len(rows)), own]
    assert np.allclose(highest, [mine[own == k].mean() + 4 * mine[own == k].std() + 0.1 for k in (0, 1)])
    loss = [-np.log(li.scores(entropy, h)[np.arange(len(rows)), own] + 1e-9).mean() for h in li.HEATS]
    assert heat == li.HEATS[int(np.argmin(loss))]
