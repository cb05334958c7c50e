"""Packing tokenized documents into sequences of one length, shortest pack first."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.store import saved

END = b"\0\0\0\0"  # id 0 ends every document
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
BREAK = "<|endoftext|>"  # in a text, stands for the vocabulary's one special id
KNOWN_PARTS = 100_000  # words whose ids a worker keeps
PIECES = "doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"


class ByteBPE:
    """Ids of a byte-level BPE vocabulary as packed 32-bit integers.

    A word with the space before it is always encoded on its own, so the ids of
    common words are looked up. Text with a space before other white space is
    encoded whole, since white space then runs on across words.
    """

    def __init__(self, ranks_file: str):
        import base64

        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = array("I", [len(ranks)]).tobytes()
        self.words = _Words(self.ids)

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def document(self, text: str) -> bytes:
        return self.special.join(map(self.passage, text.split(BREAK))) + END

    def passage(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        if len(self.words) > KNOWN_PARTS:
            self.words.clear()
        return self.ids(first) + b"".join(map(self.words.__getitem__, rest))


class _Words(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 40:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _tokenizer(ranks_file: str) -> ByteBPE:
    return ByteBPE(ranks_file)


def token_pieces(docs: DataFrame, ranks_file: str, size: int = 1024) -> DataFrame:
    """Tokenize each document and cut its ids into pieces of at most ``size``.

    ``ranks_file`` must lie at the same path on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(ranks_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = tokenizer.document(text or "")
                n = len(ids) // 4
                rows += [(doc, at, min(size, n - at), zlib.crc32(ids[4 * at:4 * (at + size)]), n) for at in range(0, n, size)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES.format(kind=kind))


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Plan packs from a histogram of lengths: (lengths in a pack, number of such packs).

    Lengths are placed longest first, each into the packs that hold least so
    far; a length that no longer fits there opens new packs. Equal packs are
    kept as one pattern with a count, so the work depends on the number of
    different lengths and not on the number of pieces.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                by_room[size - length].append(((length,), left))
                break
            pattern, packs = by_room[room].pop()
            used = min(packs, left)
            if packs > used:
                by_room[room].append((pattern, packs - used))
            if not by_room[room]:
                del by_room[room]
            by_room[room - length].append(((*pattern, length), used))
            left -= used
    merged: dict[tuple[int, ...], int] = defaultdict(int)
    for patterns in by_room.values():
        for pattern, packs in patterns:
            merged[pattern] += packs
    return sorted(merged.items(), reverse=True)


def pack_documents(docs: DataFrame, ranks_file: str | None = None, size: int = 1024) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` ids.

    Reads ``doc_id`` and ``text``; a null text counts as empty, and every
    document ends in id 0. Only documents longer than ``size`` are cut. Returns
    one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Repeated rows are packed as often as they occur.
    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.

    The histogram (at most ``size`` rows) is planned on the driver. Pieces are
    numbered within their length by hash buckets, so no task ranks a common
    length alone, and find their place by a join on length and rank.
    """
    spark = docs.sparkSession
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = saved(token_pieces(docs, ranks_file, size), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    places, taken, sequence = [], defaultdict(int), 0
    for pattern, packs in shortest_pack_first(histogram, size):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + packs, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    places = spark.createDataFrame(places, "length long, low long, high long, first_sequence long, offset long")

    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(histogram.values()) // 100_000)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1).join(counts, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("earlier")))
    return (ranked.join(F.broadcast(places), "length").where("rank >= low and rank < high")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))
