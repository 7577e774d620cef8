"""The corpus pipeline: from raw documents to balanced training shards, one stored table after each stage.

Toxic documents go first, then near duplicates and documents that leak a benchmark.  The rest is mixed to the wanted
source weights and dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.llm import decontaminate, mixing, near_dedup, sharding, toxicity
from ludex.llm.frames import stored
from ludex.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labels, does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share four fifths of their shingles or more."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources want them."""
    return mixing.mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document of the mix with its ``shard`` and its ``slot`` there; repeats of a document are scattered.

    Columns of the documents that have one of these names, in any case, get ``input_`` before it.
    """
    names, used = [], {"shard", "slot", *map(str.lower, docs.columns)}
    for name in docs.columns:
        if name.lower() in ("shard", "slot"):
            while name.lower() in used:
                name = "input_" + name
            used.add(name.lower())
        names.append(name)
    return sharding.assign_shards(docs.toDF(*names), scatter=True).select("row.*", "shard", "slot")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each stage reads what the one before it stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
