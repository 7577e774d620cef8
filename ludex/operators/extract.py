"""Extraction of catalog rows from listing pages and of tags, paging and
rating comments from item-API responses.

Both run over tables of pages that were already fetched.  Listing pages are
HTML, read with JVM-side regular expressions (only entity decoding of the
title is a pandas UDF).  API bodies are XML, parsed by ``from_xml`` with an
explicit schema; a body that does not parse (cut off mid-document) shows up in
``_corrupt_record`` and is not usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import html_unescape, strip_white
from ludex.session import ensure_importable

# One data row: a tr element whose id attribute is row_, quoted either way.
_ROW = r"(?is)<tr\b[^>]*?\bid\s*=\s*['\"]row_['\"][^>]*>(.*?)</tr>"
_RANK_TD = r"(?is)<td\b[^>]*?\bclass\s*=\s*['\"]collection_rank['\"][^>]*>(.*?)</td>"
_RATING_TD = r"(?is)<td\b[^>]*?\bclass\s*=\s*['\"]collection_bggrating['\"][^>]*>(.*?)</td>"
_PRIMARY_A = r"(?is)(<a\b[^>]*?\bclass\s*=\s*['\"]primary['\"][^>]*>)(.*?)</a>"
_HREF = r"(?is)\bhref\s*=\s*(?:'([^']*)'|\"([^\"]*)\")"
_TAGS = r"(?s)<[^>]*>"

# Link types of the item API and the tag column each one fills.
LINK_TYPES = [
    ("categories", "boardgamecategory"),
    ("mechanics", "boardgamemechanic"),
    ("family", "boardgamefamily"),
    ("expansions", "boardgameexpansion"),
    ("integrations", "boardgameintegration"),
    ("designers", "boardgamedesigner"),
    ("publishers", "boardgamepublisher"),
]

API_SCHEMA = (
    "item array<struct<_type:string,_id:string,"
    "link:array<struct<_type:string,_value:string>>,"
    "comments:struct<_page:string,_totalitems:string,"
    "comment:array<struct<_username:string,_rating:string,_value:string>>>>>,"
    "_corrupt_record string"
)
# A document whose root element is followed by white space, comments and instructions only.
_CLOSED_ROOT = (
    r"(?s)\A\x{FEFF}?(?:\s++|<\?.*?\?>|<!--.*?-->|<![^>]*>)*+<([\w:.-]++)"
    r"(?:[^>]*/>|.*</\1\s*>)(?:\s++|<\?.*?\?>|<!--.*?-->)*+\z"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def _text(c: Column) -> Column:
    return F.regexp_replace(c, _TAGS, "")


def extract_catalog(pages: DataFrame) -> DataFrame:
    """One row per data row of every fetched listing page.

    Returns ``(fetch_seq, page, row, item_id, catalog_rank, name, link,
    num_voters)`` with ``row`` numbering data rows within a fetch from 1.
    """
    ensure_importable(pages.sparkSession)
    rows = pages.select(
        "fetch_seq", "page", F.posexplode(F.regexp_extract_all("html", F.lit(_ROW), 1)).alias("pos", "tr")
    )
    anchor = F.regexp_extract("tr", _PRIMARY_A, 1)
    has_anchor = F.regexp_like(F.col("tr"), F.lit(_PRIMARY_A))
    href_single = F.regexp_extract(anchor, _HREF, 1)
    href_double = F.regexp_extract(anchor, _HREF, 2)
    link = F.when(has_anchor, F.when(href_single != "", href_single).otherwise(href_double))
    rank_text = strip_white(_text(F.regexp_extract("tr", _RANK_TD, 1)))
    voters = F.element_at(F.regexp_extract_all("tr", F.lit(_RATING_TD), 1), 3)
    voters_text = strip_white(_text(voters))
    parsed = rows.select(
        "fetch_seq",
        "page",
        (F.col("pos") + 1).cast("int").alias("row"),
        link.alias("link"),
        F.when(has_anchor, F.regexp_extract("tr", _PRIMARY_A, 2)).alias("raw_name"),
        F.when(F.regexp_like(rank_text, F.lit(r"^[+-]?(\d+([.]\d*)?|[.]\d+)$")), rank_text.try_cast("double")).alias(
            "catalog_rank"
        ),
        F.when(F.regexp_like(voters_text, F.lit(r"^[+-]?\d+$")), voters_text.try_cast("long")).alias("num_voters"),
    )
    part = F.split_part(F.col("link"), F.lit("/"), F.lit(3))
    return parsed.select(
        "fetch_seq",
        "page",
        "row",
        F.when(F.regexp_like(part, F.lit(r"^[+-]?\d+$")), part.try_cast("long")).alias("item_id"),
        "catalog_rank",
        html_unescape(F.col("raw_name")).alias("name"),
        "link",
        "num_voters",
    )


def chosen_listing_fetches(pages: DataFrame) -> DataFrame:
    """Per page, its latest fetch with at least one data row: ``(page, fetch_seq)``."""
    counted = pages.select("fetch_seq", "page", F.size(F.regexp_extract_all("html", F.lit(_ROW), 0)).alias("n"))
    return counted.where(F.col("n") > 0).groupBy("page").agg(F.max("fetch_seq").alias("fetch_seq"))


def listing_cutoff(pages: DataFrame, max_voters: int = 9) -> DataFrame:
    """Pages to keep: through the first whose chosen fetch lists a game with <= max_voters."""
    chosen = chosen_listing_fetches(pages)
    rows = extract_catalog(pages.join(chosen, ["page", "fetch_seq"], "left_semi"))
    per_page = rows.groupBy("page", "fetch_seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("num_voters") <= max_voters).alias("low"),
    )
    cutoff = per_page.where(F.col("low") > 0).agg(F.min("page").alias("c"))
    one = F.lit(1).alias("__one")
    return (
        per_page.select("*", one)
        .join(cutoff.select("*", one), "__one")
        .where(F.col("c").isNull() | (F.col("page") <= F.col("c")))
        .select("page", "fetch_seq", F.col("rows").cast("long"))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse API bodies; adds ``doc`` (parsed struct) and ``usable``.

    A fetch is usable when its status is 200 and its body is a complete XML
    document, with nothing but white space, comments and instructions after
    the root element.
    """
    doc = F.from_xml(F.col("xml"), API_SCHEMA, _XML_OPTIONS)
    # Exploding a one-element array keeps the optimizer from repeating the parse in every later expression.
    parsed = responses.select("*", F.explode(F.array(doc)).alias("doc"))
    return parsed.withColumn(
        "usable",
        (F.col("status") == 200)
        & F.col("doc").isNotNull()
        & F.col("doc._corrupt_record").isNull()
        & F.regexp_like(F.col("xml"), F.lit(_CLOSED_ROOT)),
    )


def _items(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "fetch_seq", "batch_id", "page", F.posexplode(F.col("doc.item")).alias("pos", "item")
    ).select(
        "fetch_seq",
        "batch_id",
        "page",
        (F.col("pos") + 1).cast("int").alias("item_position"),
        F.col("item._id").try_cast("long").alias("item_id"),
        "item",
    )


def _link_values(link_type: str) -> Column:
    links = F.coalesce(F.col("item.link"), F.array().cast("array<struct<_type:string,_value:string>>"))
    return F.transform(F.filter(links, lambda x: x["_type"] == F.lit(link_type)), lambda x: x["_value"])


def extract_item_tags(responses: DataFrame) -> DataFrame:
    """Tag values per item of each usable page-1 response, in document order."""
    parsed = parse_responses(responses.where((F.col("page") == 1) & (F.col("status") == 200)))
    items = _items(parsed.where("usable"))
    return items.select(
        "fetch_seq",
        "item_position",
        "item_id",
        *[_link_values(t).alias(c) for c, t in LINK_TYPES],
    )


def extract_paging(responses: DataFrame) -> DataFrame:
    """Comment page and declared comment total per item of each usable response."""
    parsed = parse_responses(responses.where(F.col("status") == 200))
    items = _items(parsed.where("usable"))
    return items.select(
        "fetch_seq",
        "item_position",
        "item_id",
        F.col("item.comments._page").try_cast("int").alias("comment_page"),
        F.col("item.comments._totalitems").try_cast("long").alias("total_items"),
    )


def ratings_of(parsed: DataFrame) -> DataFrame:
    """One row per comment element of already-parsed usable responses."""
    items = _items(parsed)
    comments = items.select(
        "fetch_seq", "batch_id", "page", "item_id", F.explode(F.col("item.comments.comment")).alias("c")
    )
    return comments.select(
        "fetch_seq",
        "batch_id",
        "page",
        "item_id",
        F.col("c._username").alias("user_name"),
        F.col("c._rating").alias("rating"),
        F.col("c._value").alias("comment"),
    )


def extract_ratings(responses: DataFrame) -> DataFrame:
    """One rating row per comment element of every usable response, repeats kept."""
    parsed = parse_responses(responses.where(F.col("status") == 200))
    return ratings_of(parsed.where("usable")).select("fetch_seq", "item_id", "user_name", "rating", "comment")
