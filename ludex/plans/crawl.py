"""Jobs over a table folder: extraction from fetched pages and crawl bookkeeping.

Jobs that must store their result write under a fresh run folder of the
shared store (``ludex.session.run_folder``) unless ``out`` names one, and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import crawl, extract
from ludex.session import run_folder
from ludex.sources.tables import Tables


def extract_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every data row of every fetched listing page."""
    return extract.extract_catalog(Tables(spark, base).listing_pages)


def extract_item_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tag lists per item of each usable page-1 API response."""
    return extract.extract_item_tags(Tables(spark, base).api_responses)


def extract_paging(spark: SparkSession, base: str) -> DataFrame:
    """Comment page and total per item of each usable API response."""
    return extract.extract_paging(Tables(spark, base).api_responses)


def extract_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One rating row per comment of every usable API response."""
    return extract.extract_ratings(Tables(spark, base).api_responses)


def listing_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages to keep, through the first listing a game with <= 9 voters."""
    return extract.listing_cutoff(Tables(spark, base).listing_pages)


def union_listings(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every page's latest fetch, renumbered in page order."""
    return crawl.union_listings(Tables(spark, base).listing_pages)


def catalog_listing_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the stored catalog snapshot with the rows of the kept listing pages."""
    folder = out or run_folder(spark, "catalog_listing_ingest")
    snapshot = crawl.catalog_listing_ingest(Tables(spark, base).listing_pages)
    snapshot.write.mode("overwrite").parquet(f"{folder}/catalog")
    return spark.read.parquet(f"{folder}/catalog")


def batch_items(spark: SparkSession, base: str) -> DataFrame:
    """Request batches of 100 catalog ids from the first game onward."""
    return crawl.batch_items(Tables(spark, base).games)


def expected_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every comment page each batch spans."""
    return crawl.expected_pages(Tables(spark, base).api_responses)


def missing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Spanned pages without a usable fetch, with attempts and last status."""
    return crawl.missing_pages(Tables(spark, base).api_responses)


def crawl_resume_plan(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write and return the requests a stopped crawl still owes."""
    folder = out or run_folder(spark, "crawl_resume_plan")
    plan = crawl.crawl_resume_plan(Tables(spark, base).api_responses)
    plan.write.mode("overwrite").parquet(f"{folder}/resume")
    return spark.read.parquet(f"{folder}/resume")


def enrich_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the stored extended catalog with tags and voters upserted from the API."""
    t = Tables(spark, base)
    folder = out or run_folder(spark, "enrich_catalog")
    crawl.enrich_catalog(t.games, t.api_responses).write.mode("overwrite").parquet(f"{folder}/catalog")
    return spark.read.parquet(f"{folder}/catalog")


def ratings_ingest(spark: SparkSession, base: str, log_folder: str | None = None) -> DataFrame:
    """Append each page's comments to the rating log once; return the log.

    Running again with the same ``log_folder`` appends nothing new.
    """
    log = crawl.RatingsLog(spark, log_folder or run_folder(spark, "ratings_ingest"))
    log.append(Tables(spark, base).api_responses)
    return log.rows()


def stored_catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the listing catalog snapshot by position (used to restore lost ids)."""
    return crawl.catalog_listing_ingest(Tables(spark, base).listing_pages).select("position", "item_id")


def restore_ids(stripped: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Restore ids of a catalog file without them against the listing snapshot."""
    return crawl.restore_ids(stripped, stored_catalog_ids(spark, base)).select(
        "position", F.col("item_id").cast("long"), "name"
    )
