"""Jobs over a folder of stored tables: each applies one document operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (
    alignment, decontaminate, language_id, license_scan, mixing, near_dedup, quality, repeats, sharding, toxicity, warc, wrappers,
)
from ludex.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mix = mixing.mixture(read_table(spark, folder, "documents"))
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "unit.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document that has one."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, among eight shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"))
    return sharding.assign_shards(docs, keep=["doc_id", "size", "text_crc32"]).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return the merged capture index."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), compression="gzip")
    return warc.merge_index(warc.read_archives(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = toxicity.toxicity_scores(docs, labels.where(_fold(4) != 2))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= toxicity.LIMIT).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontaminate.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and a verdict for every document."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has too."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))[0]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify_languages(docs, docs.where(_fold(5) != 0))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_main_text(read_table(spark, folder, "pages"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies go together in every document."""
    files = [alignment.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), *files)[0]
