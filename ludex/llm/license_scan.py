"""License notices in documents, by MinHash over overlapping text windows.

Notices are cut into pieces of five words, or fewer if the notice is shorter.  Every document is read in windows of twice
the word pairs of a piece that overlap by half, so each piece lies whole in some window.  A window that shares any of its 24
MinHash values with a piece retrieves the notice; for a window that holds the whole piece, that fails less than once in
ten million.  The word pairs of the notice are then counted exactly, and located, in the words around the window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.frames import bind
from ludex.llm.hashing import seeds

#: Notices by which texts commonly state their license.
NOTICES = {
    "All-rights-reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Word pairs of a piece, at most.
PIECE = 4
#: The pairs of a notice stand within twice its length and so many more.
SLACK = 16
#: Each order gives two MinHash values, its lowest and its highest shingle.
ORDERS = 12
_SEEDS = [int(s) for s in seeds(ORDERS, 23).view("int64")]


def _words(text: Column) -> Column:
    """Lower-case words without punctuation at their ends."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]*[\x20\x09-\x0D]+[^\p{L}\p{N}]*", " ")
    return F.filter(F.split(F.regexp_replace(plain, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""), " "), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of all word pairs; of the word itself if there is only one."""
    pairs = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1))), lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    return bind(words, pairs)


def _ends(shingles: Column, seed: int) -> Column:
    """Lowest and highest shingle under one of the orders: hashes are random, so flipping fixed bits reorders them at random."""
    return bind(F.transform(shingles, lambda h: h.bitwiseXOR(F.lit(seed))), lambda x: F.array(F.array_min(x), F.array_max(x)))


def _values(shingles: Column) -> Column:
    """All MinHash values of a set of shingles."""
    return F.flatten(F.array(*[_ends(shingles, s) for s in _SEEDS]))


def _stretches(shingles: Column, pairs: list[int], known: dict[int, list[int]], reach: int) -> Column:
    """Every window that shares a MinHash value with a piece, with ``reach`` shingles on both sides.

    ``known`` has the values of the pieces by their length.  Only windows with one of the notices' own ``pairs`` can share one.
    """
    hits = F.filter(F.transform(shingles, lambda h, i: F.when(h.isin(pairs), i)), lambda i: i.isNotNull())

    def windows(at: Column, step: int, values: list[int]) -> Column:
        starts = F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(F.greatest(i - i % step - step, F.lit(0)), i - i % step))))
        likely = F.filter(starts, lambda w: F.exists(bind(F.slice(shingles, w + 1, 2 * step), _values), lambda v: v.isin(values)))
        begin = lambda w: F.greatest(w - reach, F.lit(0))
        return F.transform(likely, lambda w: F.struct(
            F.lit(step).alias("step"), begin(w).alias("begin"), F.slice(shingles, begin(w) + 1, w - begin(w) + 2 * step + reach).alias("around")))

    return bind(hits, lambda at: F.concat(*[windows(at, step, values) for step, values in known.items()]))


def _places(wanted: Column, around: Column, begin: Column, share: float) -> Column:
    """Where the pairs of a notice stand: for each first pair, the end that fits best and still has ``share`` of them."""
    n = F.size(wanted)
    spots = F.filter(F.transform(around, lambda h, i: F.when(F.array_contains(wanted, h), i)), lambda i: i.isNotNull())

    def place(first: Column, last: Column) -> Column:
        length = last - first + 1
        return bind(F.size(F.array_intersect(wanted, F.slice(around, first + 1, length))), lambda found: F.struct(
            (found / F.greatest(n, length)).alias("fit"), (found / n).alias("containment"),
            (begin + first).alias("first"), (begin + last).alias("last")))

    def best(at: Column, first: Column) -> Column:
        ends = F.filter(at, lambda last: (last >= first) & (last - first < 2 * n + SLACK))
        return F.array_max(F.filter(F.transform(ends, lambda last: place(first, last)), lambda p: p["containment"] >= share))

    return bind(spots, lambda at: F.filter(F.transform(at, lambda first: best(at, first)), lambda p: p.isNotNull()))


def _apart(places: Column) -> Column:
    """The places, best first, that do not overlap a better one."""
    clash = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    return F.aggregate(places, F.slice(places, 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: clash(k, p)), kept).otherwise(F.concat(kept, F.array(p))))


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, share: float = 0.8) -> DataFrame:
    """License notices in every text of ``docs`` (``doc_id``, ``text``).

    A notice counts where at least ``share`` of its word pairs stand close together; of several that fit overlapping
    places, the best does, and notices side by side all count.  Returns ``doc_id``, ``license``, ``containment`` (the
    highest) and ``first_word`` (where it is first seen).  Texts without a notice, null or empty, have no row.
    """
    spark = docs.sparkSession
    table = spark.range(1).select(F.explode(F.create_map(*[F.lit(x) for pair in notices.items() for x in pair])).alias("license", "notice"))
    table = table.select("license", _shingles(_words(F.col("notice"))).alias("pairs")).select(
        "license", "pairs", F.array_distinct("pairs").alias("wanted"), F.least(F.size("pairs"), F.lit(PIECE)).alias("step"))
    pieces = F.transform(F.sequence(F.lit(1), F.size("pairs") - F.col("step") + 1), lambda at: _values(F.slice("pairs", at, F.col("step"))))
    rows = table.select("step", "wanted", F.flatten(pieces).alias("values")).collect()
    pairs = sorted({h for r in rows for h in r["wanted"]})
    known = {step: sorted({v for r in rows if r["step"] == step for v in r["values"]}) for step in sorted({r["step"] for r in rows})}
    reach = 2 * max(len(r["wanted"]) for r in rows) + SLACK

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), bind(_words(F.col("text").cast("string")), _shingles).alias("shingles"))
    found = read.select("doc_id", bind(F.col("shingles"), lambda s: F.struct(
        _stretches(s, pairs, known, reach).alias("stretches"), F.xxhash64(s).alias("content"))).alias("m"))
    likely = found.select("doc_id", "m.content", F.explode("m.stretches").alias("s")).select("doc_id", "content", "s.*")
    likely = likely.join(F.broadcast(table.drop("pairs")), "step").where(
        F.size(F.array_intersect("wanted", "around")) >= share * F.size("wanted"))
    places = likely.select("doc_id", "content", "license", F.size("wanted").alias("n"), F.explode(
        _places(F.col("wanted"), F.col("around"), F.col("begin"), share)).alias("p")).select("doc_id", "content", "license", "n", "p.*").distinct()

    # Places that overlap, directly or through others, are settled together.
    in_text = Window.partitionBy("doc_id", "content").orderBy("first", "last", "license")
    before = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    places = places.withColumn("opens", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    places = places.withColumn("cluster", F.sum("opens").over(in_text))
    clusters = places.groupBy("doc_id", "content", "cluster").agg(
        F.sort_array(F.collect_list(F.struct("fit", "n", "license", "containment", "first", "last")), asc=False).alias("places"))
    return clusters.select("doc_id", F.explode(_apart(F.col("places"))).alias("p")).groupBy("doc_id", F.col("p.license").alias("license")).agg(
        F.max("p.containment").alias("containment"), F.min("p.first").alias("first_word"))
