"""Small shared pieces of the document jobs: stored steps, whole groups per task, row-safe joins, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import ensure_importable, run_folder

#: Regular-expression class of the characters that separate words.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` under the shared store and read it back: a cut in the lineage that outlives lost executors."""
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable by its executors' Python workers."""
    ensure_importable(df.sparkSession)
    return df


def text_version(docs: DataFrame) -> Column:
    """A number for the id and text of each row of ``docs``; null without an id."""
    doc_id = F.col("doc_id").cast("long")
    return F.when(doc_id.isNotNull(), F.xxhash64(doc_id, F.col("text").cast("string")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``version`` (see ``text_version``) in ``kept``, and every row without an id.

    Of rows with equal id and text, that whose JSON form has the smallest hash stays.  The columns travel as one struct, so
    their names cannot clash with anything.
    """
    rows = docs.select(text_version(docs).alias("version"), F.struct("*").alias("row"))
    one = rows.join(kept.select("version"), "version", "left_semi").groupBy("version").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return one.select("row.*").unionByName(rows.where("version IS NULL").select("row.*"))


def drop_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows without an id stay."""
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return rows.join(ids.select(F.col("doc_id").alias("id")), "id", "left_anti").select("row.*")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often the expression repeats it."""
    return F.transform(F.array(value), use)[0]


def in_slices(batches: Iterable[pd.DataFrame], column: str, most: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Cut ``batches`` into frames whose values in ``column`` are about ``most`` long together; a longer one gets a frame of its own."""
    for batch in batches:
        part = np.cumsum([len(value or "") for value in batch[column]], dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.iloc[start:end]


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no group of ``keys`` is cut: each frame holds one or more whole groups."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        same = np.flatnonzero((values != values[-1]).any(axis=1))
        cut = int(same[-1]) + 1 if len(same) else 0
        if held and (cut or (held[-1][keys].to_numpy()[-1] != values[0]).any()):
            if (held[-1][keys].to_numpy()[-1] != values[0]).any():
                yield pd.concat(held, ignore_index=True)
                held = []
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Start of each group of a sorted frame, and its length at the end."""
    values = frame[keys].to_numpy()
    return np.concatenate([[0], np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1, [len(frame)]])


def components(links: DataFrame, step: str) -> DataFrame:
    """Connected components of ``links`` (a, b): every linked node with the smallest node it can reach.

    Alternates two star contractions.  Each turn is a few joins and aggregations over the links, stored before
    the next, and the number of turns grows with the logarithm of the longest path.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), step
    )
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
        )).alias("e")).select("e.*").where("u <> v").distinct()
        edges = stored(small, step)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        mark = now
