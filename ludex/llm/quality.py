"""Document quality by weak supervision over simple rules.

Every rule votes good or bad, or abstains in its grey zone.  Expectation-maximisation over the counted vote patterns
estimates how often each rule is right about good and about bad documents, without labels.  A document's posterior
probability of being good then decides.  The rules look at different traits, and each common kind of bad text shows in
several of them; so one failed rule that good documents often fail too does not reject a document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import SPACE_CHARS, SPACE_CLASS, bind, stored

WINDOW = 8
#: How often a rule is right about good and about bad documents before any is counted, and the share of documents that
#: this first guess weighs as much as.
START, START_WEIGHT = (0.98, 0.3), 0.001
#: Letters in one run, with apostrophes or hyphens, at most one mark before and two after it.
PLAIN_WORD = r"^[\p{Ps}\p{Pi}'\"]?\p{L}[\p{L}\p{M}'’-]*+(?:[.,;:?!](?!!)[\p{Pe}\p{Pf}'\"]?|[\p{Pe}\p{Pf}'\"][.,;:?!]?)?$"


def _without(text: Column, letters: str) -> Column:
    return F.length(F.translate(text, letters, ""))


def _repeated_words(words: Column) -> Column:
    """Number of words in windows of eight that occur at least twice in the same text."""
    last = F.size(words) - WINDOW
    windows = lambda h: F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(h, i + 1, WINDOW)))

    def covered(ordered: Column) -> Column:
        value = lambda i: F.get(ordered, i)["h"]
        twice = F.filter(ordered, lambda x, i: x["h"].eqNullSafe(value(i + 1)) | (F.when(i > 0, value(i - 1)).eqNullSafe(x["h"])))
        at = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return bind(at, lambda a: F.aggregate(
            F.transform(a, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(a, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(placed, covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(last < 1, 0).otherwise(bind(hashes, lambda h: bind(windows(h), count)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every text; all 0 for a null text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE_CHARS, "")) > 0)

    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
                        F.size(F.filter(words, lambda w: w.rlike(PLAIN_WORD))).cast("long").alias("n_plain"),
                        F.size(F.filter(words, lambda w, i: F.when(i > 0, F.get(words, i - 1)) == w)).cast("long").alias("n_doubled"),
                        _repeated_words(words).cast("long").alias("n_repeat_words"))

    words = F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        bind(words, measures).alias("m"),
        _without(text, SPACE_CHARS).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
    ).select("doc_id", "m.*", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals")


def _rule(value: Column, good: tuple[float, float], bad: tuple[float, float]) -> Column:
    """1 inside ``good``, 0 outside ``bad``, null between them or if there is nothing to measure."""
    return F.when(value.between(*good), 1).when((value < bad[0]) | (value > bad[1]), 0)


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_measures``."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    share = lambda name: F.col(name) / words
    top = math.inf
    return {
        "length": _rule(F.col("n_words"), (50, top), (20, top)),
        "word_length": _rule(share("word_chars"), (3, 10), (2, 15)),
        "symbols": _rule(share("n_symbols"), (0, 0.05), (0, 0.2)),
        "plain_words": _rule(share("n_plain"), (0.8, 1), (0.6, 1)),
        "doubled_words": _rule(share("n_doubled"), (0, 0.05), (0, 0.15)),
        "lines": _rule(F.col("n_dup_lines") / F.when(F.col("n_lines") > 1, F.col("n_lines")), (0, 0.1), (0, 0.5)),
        "repeats": _rule(share("n_repeat_words"), (0, 0.1), (0, 0.3)),
        "variety": _rule(F.when(F.col("n_words") >= 50, share("n_distinct")), (0.2, 1), (0.1, 1)),
        "capitals": _rule(F.col("n_capitals") / F.when(F.col("word_chars") > 0, F.col("word_chars")), (0, 0.2), (0, 0.5)),
    }


def _log_odds(model: dict[str, tuple[float, float]], prior: float) -> Column:
    """Log-odds that a document is good, given its votes and how often each rule is right about good and bad ones."""
    total = F.lit(math.log(prior / (1 - prior)))
    for name, (good, bad) in model.items():
        total = total + F.when(F.col(name) == 1, math.log(good / (1 - bad))).when(
            F.col(name) == 0, math.log((1 - good) / bad)).otherwise(0.0)
    return total


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def estimate_rules(patterns: DataFrame, rules: list[str], turns: int = 50) -> tuple[dict[str, tuple[float, float]], float]:
    """How often each rule is right about good and about bad documents, and the share of good ones.

    ``patterns`` counts (``n``) each combination of votes, so it has at most 3 rows to the power of the rules.  Every
    rule starts as ``START``, which then weighs as much as a few documents; the estimates are free to leave it.
    """
    model, prior = {r: START for r in rules}, 0.8
    for _ in range(turns):
        good = F.col("n") * _probability(_log_odds(model, prior))
        bad = F.col("n") - good
        sums = [F.sum("n").alias("all"), F.sum(good).alias("good")]
        for r in rules:
            sums += [F.sum(F.when(F.col(r) == v, w)).alias(f"{r}_{k}{v}") for k, w in (("g", good), ("b", bad)) for v in (0, 1)]
        got = {k: v or 0.0 for k, v in patterns.agg(*sums).first().asDict().items()}
        if not got["all"]:
            break
        held, new = START_WEIGHT * got["all"], {}
        for r in rules:
            new[r] = tuple((got[f"{r}_{k}{v}"] + start * held) / (got[f"{r}_{k}0"] + got[f"{r}_{k}1"] + held)
                           for k, v, start in (("g", 1, START[0]), ("b", 0, START[1])))
        change = max(abs(a - b) for r in rules for a, b in zip(new[r], model[r]))
        model, prior = new, min(max(got["good"] / got["all"], 0.01), 0.99)
        if change < 1e-4:
            break
    return model, prior


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures, posterior ``quality`` (0 to 1) and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated windows; they are never kept.
    Others are kept if they are more likely good than bad.  Null, empty and blank texts have no words and fail.
    """
    rules = votes()
    measured = stored(text_measures(docs).select("*", *[v.alias(k) for k, v in rules.items()]), "quality")
    patterns = stored(measured.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "quality")
    quality = _probability(_log_odds(*estimate_rules(patterns, list(rules))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"), quality.alias("quality"),
    )
