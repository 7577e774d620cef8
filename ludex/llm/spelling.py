"""Groups of spelling variants: words one edit apart, each led to its most frequent form.

Words lie in blocks of equal length and equal letter counts in a few letter groups.  One edit moves a word to its own
block or to one of a few neighbours, so only these meet.  Where two blocks meet, a product of their letter-count
matrices (a Gram block) gives every squared distance at once.  One edit changes letter counts by a squared distance
of at most two; pairs that close are checked letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import group_bounds, python_ready, stored

#: Letters of a word: A to Z and the range U+00C0 to U+00FF, either case.
WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least this many times as frequent as its variant.
LEAD = 2
#: Letter groups of about equal frequency in Latin-script text; letters in none of them only count in the length.
LETTER_GROUPS = ("etwj", "aomq", "inbz", "shpfx", "rdycv", "lukg")
#: Place value of a group's count in a block's number.
PLACE = 64
#: Most words of one block that meet in memory; larger blocks are cut into parts, and all parts meet.
PART = 2048
#: Rows of one product; with a block's part as columns, it takes some tens of megabytes.
GRAM_ROWS = 4096


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z, and no other letter, in lower case."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def words_of(docs: DataFrame) -> DataFrame:
    """Every word occurrence of ``docs`` (``doc_id``, ``text``) as (``doc_id``, ``word``); null texts have none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({WORD})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """Words (``word``) long and frequent enough to compare, with their length and number of occurrences ``n``."""
    # The length is checked after counting; before it, the filter would compute every word a second time.
    return words.groupBy("word").agg(F.count("*").alias("n"), F.max(F.char_length("word")).alias("length")).where(
        (F.col("length") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """How often each letter occurs in each row; ``place`` has the column of each code point."""
    cells = place[letters] + np.arange(len(letters))[:, None] * width
    return np.bincount(cells.ravel(), minlength=len(letters) * width).reshape(-1, width).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one letter replaced, or inserted if ``b`` is wider."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def one_edit_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of ``first`` and ``second`` that are one edit apart.

    All words of an array have one length; that of ``second`` is equal or greater by one.
    """
    a, b = _letters(first), _letters(second)
    used = np.bincount(np.concatenate([a.ravel(), b.ravel()])) > 0
    place, width = np.cumsum(used) - 1, int(used.sum())
    y = _counts(b, place, width)
    square = (y * y).sum(axis=1) - 2
    found = []
    for at in range(0, len(a), GRAM_ROWS):
        x = _counts(a[at : at + GRAM_ROWS], place, width)
        # |x - y|^2 <= 2, with the squares moved to the other side of the product
        i, j = np.nonzero(2 * (x @ y.T) >= (x * x).sum(axis=1)[:, None] + square)
        for cut in range(0, len(i), 1 << 18):
            k, m = i[cut : cut + (1 << 18)] + at, j[cut : cut + (1 << 18)]
            near = _one_edit(a[k], b[m])
            found.append((k[near], m[near]))
    return np.concatenate([k for k, _ in found] or [np.empty(0, int)]), np.concatenate([m for _, m in found] or [np.empty(0, int)])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of blocks that meet.  All blocks of one length that meet the same block share its products."""
    for pdf in batches:
        pdf = pdf.sort_values(["length", "key", "part", "shorter"])
        bounds = group_bounds(pdf, ["length", "key", "part", "shorter"])
        words, ns, others, other_ns, same = (pdf[c].to_numpy() for c in ("words", "ns", "others", "other_ns", "same"))
        out = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            first, first_ns, second, second_ns = np.concatenate(words[a:b]), np.concatenate(ns[a:b]), others[a], other_ns[a]
            i, j = one_edit_pairs(first, second)
            # A block that meets itself has every pair twice.
            once = ~np.repeat(same[a:b], [len(w) for w in words[a:b]])[i] | (first[i] < second[j])
            i, j = i[once], j[once]
            out += [(first[i], second[j], second_ns[j]), (second[j], first[i], first_ns[i])]
        if out:
            yield pd.DataFrame({name: np.concatenate(x) for name, x in zip(("word", "near", "near_n"), zip(*out))})


def near_words(vocab: DataFrame) -> DataFrame:
    """Every pair of words of ``vocab`` (``word``, ``n``) one edit apart, in both directions: word, near, near_n."""
    key = sum(
        (F.char_length(F.regexp_replace("word", f"[^{letters}]", "")).cast("long") * PLACE**k for k, letters in enumerate(LETTER_GROUPS)),
        F.lit(0).cast("long"))
    keyed = vocab.select("word", "n", "length", key.alias("key"))
    parts = keyed.groupBy("length", "key").agg(F.ceil(F.count("*") / PART).alias("parts"))
    blocks = stored(
        keyed.join(parts, ["length", "key"]).groupBy("length", "key", F.pmod(F.xxhash64("word"), "parts").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("w"))
        .select("length", "key", "part", F.col("w.word").alias("words"), F.col("w.n").alias("ns")), "spelling-blocks")

    # One letter more or less changes at most one count, one replaced letter at most two.
    units = [PLACE**k for k in range(len(LETTER_GROUPS))]
    swaps = [0, *units, *(b - a for a in units for b in units if b > a)]
    steps = [(0, d) for d in swaps] + [(1, d) for d in (0, *units)]
    there = F.explode(F.array(*[F.struct(F.lit(l).alias("l"), F.lit(d).cast("long").alias("d")) for l, d in steps])).alias("step")
    left = blocks.select("*", there).select(
        (F.col("length") + F.col("step.l")).alias("length"), (F.col("key") + F.col("step.d")).alias("key"),
        F.col("part").alias("own"), "words", "ns", (F.col("step.l") == 1).alias("shorter"),
        ((F.col("step.l") == 0) & (F.col("step.d") == 0)).alias("home"))
    right = blocks.select("length", "key", "part", F.col("words").alias("others"), F.col("ns").alias("other_ns"))
    met = left.join(right, ["length", "key"]).where("NOT home OR own <= part").select(
        "length", "key", "part", "shorter", "words", "ns", "others", "other_ns", (F.col("home") & (F.col("own") == F.col("part"))).alias("same"))
    return python_ready(met).mapInPandas(_compare, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` of ``forms`` (``word``, ``form``) leads to, as (``word``, ``root``).

    Every turn doubles the steps taken, and a form is twice as frequent as its variant, so a few turns do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame) -> DataFrame:
    """Spelling variants among ``words`` (one row for each occurrence, column ``word``).

    Compares words of at least five letters that occur at least three times.  Two are near if they differ by one
    inserted, deleted or replaced letter.  A word's ``form`` is its most frequent near word (of equals the smallest),
    if that is at least twice as frequent, else null; ``root`` is where the forms end, the word itself if it has none.
    Returns word, form, root, n, n_near, form_n, a row for each word.  Nulls are no words; an empty table gives no row.
    """
    vocab = stored(vocabulary(words), "spelling-words")
    best = near_words(vocab).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    led = F.col("n") * LEAD <= -F.col("best.rank")
    found = stored(vocab.join(best, "word", "left").select(
        "word", F.when(led, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
