"""Web archives: writing captures as WARC files, reading them back, and one ordered index over all of them.

Each archive file yields a run of index lines sorted by URL key and time.  The runs are merged into capture histories in
global order: ranges of URL keys go to one task each, and the task merges its slices of the runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import python_ready, stored
from ludex.session import run_folder

END = "\r\n\r\n"
RECORDS_PER_FILE = 2_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32_sha1(data: Column) -> Column:
    """SHA-1 of ``data`` in base 32: five hexadecimal digits give four letters."""
    digits, letters = F.sha1(data), []
    for k in range(8):
        value = F.conv(F.substring(digits, 5 * k + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(value, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, revisit_from: int = 0, compression: str = "none") -> str:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return their folder.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the one with the largest id is a response; the
    others are revisits that refer to it and carry no payload.  A null payload is empty, and a null address is left out.
    There is no fetch time in the pages, so the page id counts as seconds since 1970.  A page without an id is not written.

    With ``compression="gzip"`` each file is one gzip stream: it takes a fraction of the disk, but must be unpacked from its
    start to reach a record.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).where("page_id IS NOT NULL")
    raw = F.encode("html", "UTF-8")
    digests = stored(rows.select("page_id", _base32_sha1(raw).alias("digest"), F.octet_length("html").alias("bytes")), "warc-digests")
    firsts = digests.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    known = digests.join(firsts, "digest", "left").dropDuplicates(["page_id", "digest"])
    rows = rows.withColumn("digest", _base32_sha1(raw)).join(known, ["page_id", "digest"])
    revisit = F.col("refers_to") > F.col("page_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    address = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    when = F.date_format(F.timestamp_seconds(F.pmod("page_id", F.lit(253_402_300_800))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))), line("WARC-Date", when),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.col("bytes")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">")))).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")),
    )
    folder = run_folder(pages.sparkSession, "warc")
    # Two line ends close a WARC record, and so they are what separates the lines of these text files.
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        folder, compression=compression)
    return folder


def url_key(url: str | None) -> str:
    """Sort key of an address: host labels from the right, then path and query; scheme, port and ``www`` do not count."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    labels = host.removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def records(content: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Headers, offset and block of every record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines)}
        size = int(headers["content-length"])
        block = content[end + 4 : end + 4 + size]
        if len(block) < size or content[end + 4 + size : end + 8 + size] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} is cut off")
        yield headers, at, block
        at = end + 8 + size


def _number(urn: str | None) -> int | None:
    return int(urn.strip("<>").rsplit(":", 1)[1]) if urn else None


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["url_key", "time", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "offset"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            run = []
            for h, offset, block in records(gzip.decompress(content) if path.endswith(".gz") else content):
                digest = h["warc-payload-digest"].removeprefix("sha1:")
                if h["warc-type"] == "response" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
                    raise ValueError(f"{path}: the payload at byte {offset} does not have its digest")
                url = h.get("warc-target-uri")
                run.append((url_key(url), h["warc-date"], _number(h["warc-record-id"]), url, h["warc-type"],
                            int(h["x-payload-length"]), digest, _number(h.get("warc-refers-to")), offset))
            run.sort(key=lambda x: x[:3])
            out = pd.DataFrame(run, columns=columns).astype({"refers_to": "Int64"})
            yield out.assign(archive=path, place=range(len(run)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One index line for each record of the archives, sorted inside each archive; every payload is checked.

    ``offset`` is the record's first byte in the archive, after unpacking where that is compressed.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return python_ready(files).mapInPandas(
        _index, "url_key string, time string, page_id long, url string, record_type string, payload_bytes long, "
                "payload_digest string, refers_to long, offset long, archive string, place int")


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a new value meets one rival per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * self.size
        for k in range(self.size):
            self._play(k)

    def _before(self, a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return a < 0
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x <= y)

    def _play(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [pdf for pdf in batches if len(pdf)]
    if not parts:
        return
    lines = pd.concat(parts, ignore_index=True)
    keys = list(zip(lines["url_key"], lines["time"], lines["page_id"], range(len(lines))))
    runs = [iter([keys[i] for i in rows[lines["place"].to_numpy()[rows].argsort()]])
            for rows in lines.groupby("archive").indices.values()]
    order = [x[3] for x in LoserTree(runs)]
    for i in range(0, len(order), 10_000):
        yield lines.iloc[order[i : i + 10_000]].drop(columns="place")


def merge_index(index: DataFrame, lines_per_range: int = 200_000) -> DataFrame:
    """Merge the sorted runs of ``read_archives`` into capture histories in global order of URL key and time.

    The partitions follow each other in order; each holds about ``lines_per_range`` lines.
    """
    runs = stored(index, "warc-index")
    ranges = runs.count() // lines_per_range + 1
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema if f.name != "place")
    return runs.repartitionByRange(ranges, "url_key", "time", "page_id").mapInPandas(_merge, schema)
