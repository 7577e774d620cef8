"""Alignment of two tokenizers over a corpus, with how often each pair of their tokens goes together.

Both tokenizers cut the same bytes.  Tokens whose byte ranges overlap are linked; places where tokens of both end cut
a text into groups.  An inverted index keeps, for every linked pair of token ids, compressed bitmaps of the documents
that hold it, in blocks of documents: one bitmap says where the pair occurs, further planes hold the binary digits of
how often.  Bits are counted for the number of documents of a pair, and the bitmaps lead that number back to the
documents.  Only bitmaps and counts travel, never links.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import python_ready, stored

#: Token ids of either tokenizer are below 2**ID_BITS.
ID_BITS = 20
#: Most documents of one block; their places take 16 bits.
BLOCK_DOCS = 1 << 16
#: Links held before a block ends early.
BLOCK_LINKS = 6_000_000
#: Characters tokenized at a time.
SLICE_CHARS = 1 << 20
#: Pairs whose counts are sent to every task; if there are more, they meet the bitmaps in a join by pair.
BROADCAST_PAIRS = 1_000_000
#: Plane number of the bitmap that says where a pair occurs; plane k holds digit k of the occurrences beyond the first.
PRESENCE = -1
#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCAN = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pair long, plane int, n_docs long, dense boolean, docs binary")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_level_encoder(vocabulary: bytes) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """Encoder of a byte-level BPE file (JSON), and the bytes of each token.  Special tokens in a text are plain text."""
    model = json.loads(vocabulary)["model"]
    of = printable_bytes()
    merged = {a + b for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])}
    ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token in merged or len(token) == 1}
    order = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if order != sorted(order):
        raise ValueError("token ids do not follow the order of the merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return lambda text: np.array(encoding.encode_ordinary(text), dtype=np.int64), table


def piece_encoder(model: bytes) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """Encoder of a SentencePiece model, and the bytes of each piece; control pieces have none."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        hidden = pieces.is_control(i) or pieces.is_unknown(i)
        table.append(b"" if hidden else bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return lambda text: np.array(pieces.encode(text), dtype=np.int64), table


@lru_cache(maxsize=2)
def _encoders(a: bytes, b: bytes):
    return *byte_level_encoder(a), *piece_encoder(b)


@lru_cache(maxsize=1)
def _id_texts(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id below ``n`` in decimal digits followed by ``,``, ``|`` or ``;``, in eight bytes, and its length."""
    texts = [f"{i}{mark}".encode() for i in range(n) for mark in ",|;"]
    return np.array(texts, dtype="S8").view(np.uint8).reshape(-1, 8), np.array([len(t) for t in texts])


def shared_stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches between neighbouring token ends of a text: token of a, token of b, and whether both end there.

    Two byte ranges overlap in one stretch, and each stretch belongs to one token of each, so these are the links.
    """
    marks = np.zeros(ends_a[-1] + 1, dtype=np.uint8)
    marks[ends_a] = 1
    marks[ends_b] |= 2
    marks = marks[np.flatnonzero(marks)]
    of_a, of_b = marks & 1, marks >> 1
    return np.cumsum(of_a, dtype=np.int64) - of_a, np.cumsum(of_b, dtype=np.int64) - of_b, marks == 3


def describe_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_ids: int) -> bytes:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3``, from its token ids and the last token of each group."""
    codes = np.empty(len(a) + len(b), dtype=np.int64)
    before_a = np.append(-1, last_b[:-1]) + 1  # tokens of b in earlier groups
    mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    codes[np.arange(len(a)) + np.repeat(before_a, np.diff(np.append(-1, last_a)))] = a * 3 + mark_a
    codes[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(np.append(-1, last_b)))] = b * 3 + mark_b
    texts, lengths = _id_texts(n_ids)
    return texts[codes][np.arange(8) < lengths[codes][:, None]].tobytes()[:-1]


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column over ``data``, cut into ``lengths`` bytes."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def bitmap_rows(pairs: np.ndarray, places: np.ndarray, docs: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool, pa.Array]]:
    """Compressed bitmaps from postings sorted by pair and place: pairs, bits set, whether dense, and the bitmaps.

    A dense bitmap has a bit for each of the block's ``docs`` documents; a sparse one lists 16-bit places, which is
    shorter for rare pairs.
    """
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.empty(0, dtype=np.int64)
    counts = np.diff(np.append(starts, len(pairs)))
    width = -(-docs // 8)
    dense = 2 * counts > width
    rare = np.repeat(~dense, counts)
    yield pairs[starts[~dense]], counts[~dense], False, _binary(places[rare].astype(np.uint16).view(np.uint8), 2 * counts[~dense])
    common = np.flatnonzero(dense)
    for at in range(0, len(common), 256):
        rows = common[at : at + 256]
        bits = np.zeros((len(rows), width * 8), dtype=bool)
        for k, r in enumerate(rows):
            bits[k, places[starts[r] : starts[r] + counts[r]]] = True
        yield pairs[starts[rows]], counts[rows], True, _binary(np.packbits(bits, axis=1).ravel(), np.full(len(rows), width))


def _rows(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns and nulls elsewhere; single values are repeated."""
    def column(field):
        x = columns.get(field.name)
        if isinstance(x, pa.Array):
            return x
        if x is None or np.isscalar(x):
            return pa.repeat(pa.scalar(x, field.type), n)
        return pa.array(x, type=field.type)
    return pa.RecordBatch.from_arrays([column(f) for f in schema], schema=schema)


def _index_block(schema: pa.Schema, block: int, links: list[np.ndarray], docs: int) -> Iterator[pa.RecordBatch]:
    codes = np.concatenate(links) if links else np.empty(0, dtype=np.int64)
    codes.sort()
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.empty(0, dtype=np.int64)
    more = np.diff(np.append(starts, len(codes))) - 1
    codes = codes[starts]
    planes = [(PRESENCE, codes)] + [(k, codes[(more >> k) & 1 == 1]) for k in range(int(more.max(initial=0)).bit_length())]
    for plane, held in planes:
        for pairs, counts, dense, bitmaps in bitmap_rows(held >> 16, held & 0xFFFF, docs):
            for at in range(0, len(pairs), 1 << 16):
                cut = slice(at, at + (1 << 16))
                yield _rows(schema, len(pairs[cut]), block=block, pair=pairs[cut], plane=plane, n_docs=counts[cut], dense=dense, docs=bitmaps[cut])


def _scan(a: bytes, b: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns documents into a row each, and a row for each bitmap of their token pairs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, bytes_a, encode_b, bytes_b = _encoders(a, b)
        length_a, length_b = np.array([len(x) for x in bytes_a]), np.array([len(x) for x in bytes_b])
        n_ids = max(len(bytes_a), len(bytes_b))
        schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                            ("groups_sha256", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n_docs", pa.int64()), ("dense", pa.bool_()), ("docs", pa.binary())])
        block, links, held, docs = None, [], 0, 0
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if block is None:
                    block = row
                counts, digest = (0, 0, 0, 0), ""
                x, y = (encode_a(" " + text), encode_b(text)) if text else ((), ())
                if len(x) and len(y) and b"".join(map(bytes_b.__getitem__, y.tolist())) == b" " + text.encode():
                    ends_a, ends_b = np.cumsum(length_a[x]), np.cumsum(length_b[y])
                    at_a, at_b, both = shared_stretches(ends_a, ends_b)
                    groups = describe_groups(x, y, at_a[both], at_b[both], n_ids)
                    pairs = (x[at_a] << ID_BITS) | y[at_b]
                    counts, digest = (len(x), len(y), int(both.sum()), len(pairs)), hashlib.sha256(groups).hexdigest()
                    links.append((pairs << 16) | docs)
                    held += len(pairs)
                rows.append((block, docs, doc_id, *counts, digest))
                docs += 1
                if docs == BLOCK_DOCS or held >= BLOCK_LINKS:
                    yield from _index_block(schema, block, links, docs)
                    block, links, held, docs = None, [], 0, 0
            if rows:
                yield _rows(schema, len(rows), **dict(zip(schema.names, map(list, zip(*rows)))))
        if docs:
            yield from _index_block(schema, block, links, docs)
    return scan


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums, for each document, over the bitmaps of its block (sorted by block): pair counts, and links to a best pair."""
    def result():
        found = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(found), block), found.astype(np.int32), sums[0][found], sums[1][found])],
                                          names=["block", "place", "count_sum", "n_best"])
    block, sums = None, None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, [len(blocks)]]) if len(blocks) else [0]
        for start, end in zip(edges[:-1], edges[1:]):
            if blocks[start] != block:
                if block is not None:
                    yield result()
                block, sums = blocks[start], np.zeros((2, BLOCK_DOCS), dtype=np.int64)
            part = batch.slice(start, end - start)
            weights = np.stack([part.column("count").to_numpy(), part.column("best").to_numpy()])
            docs, dense = part.column("docs"), part.column("dense").to_numpy(zero_copy_only=False)
            offsets = np.frombuffer(docs.buffers()[1], dtype=np.int32)[docs.offset : docs.offset + len(docs) + 1]
            data = np.frombuffer(docs.buffers()[2], dtype=np.uint8)
            size = np.diff(offsets)
            listed = data[offsets[0] : offsets[-1]][np.repeat(~dense, size)].view(np.uint16)
            for k in range(2):
                sums[k] += np.bincount(listed, np.repeat(weights[k, ~dense], size[~dense] // 2), BLOCK_DOCS).astype(np.int64)
            for r in np.flatnonzero(dense):
                places = np.flatnonzero(np.unpackbits(data[offsets[r] : offsets[r + 1]]))
                sums[:, places] += weights[:, r, None]
    if block is not None:
        yield result()


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, or of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level BPE and a SentencePiece model over all ``docs`` (``doc_id``, ``text``).

    ``byte_level`` and ``pieces`` are the files' contents; the first encodes a text after a space, as the second adds
    one itself.  Returns two tables.  Of documents, one for each row: doc_id, n_a, n_b (tokens), n_groups, n_links,
    n_best (links whose pair is in as many documents as any with that first token), count_sum (documents of the pair,
    over all links) and groups_sha256.  Of pairs: a, b, n_docs, best.

    Texts that are null, empty, or not given back exactly by the tokens have no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own.
    """
    rows = python_ready(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scan = stored(rows.mapInArrow(_scan(byte_level, pieces), SCAN), "token-bitmaps")
    bitmaps = scan.where("pair IS NOT NULL")
    counts = bitmaps.where(F.col("plane") == PRESENCE).groupBy("pair").agg(F.sum("n_docs").alias("count"))
    first = F.shiftright("pair", ID_BITS)
    top = counts.groupBy(first.alias("a")).agg(F.max("count").alias("top"))
    pairs = stored(counts.withColumn("a", first).join(top, "a").select(
        "pair", "count", (F.col("count") == F.col("top")).cast("long").alias("best")), "token-pairs")

    times = F.when(F.col("plane") == PRESENCE, 1).otherwise(F.expr("shiftleft(1L, plane)"))
    weights = F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs
    weighed = bitmaps.select("pair", "block", "dense", "docs", times.alias("times")).join(weights, "pair").select(
        "block", "dense", "docs", (F.col("times") * F.col("count")).alias("count"), (F.col("times") * F.col("best")).alias("best"))
    sums = weighed.repartition("block").sortWithinPartitions("block").mapInArrow(
        _add_up, "block long, place int, count_sum long, n_best long")
    documents = scan.where("pair IS NULL").select(
        "block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"
    ).join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    return documents, pairs.select(
        first.alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), F.col("count").alias("n_docs"), (F.col("best") == 1).alias("best"))
