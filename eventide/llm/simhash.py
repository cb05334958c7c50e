"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.skew import look_up
from eventide.llm.store import saved
from eventide.operators.components import connected_components

HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Letters A-Z are lowered and words end at ASCII white space. A bit is set
    when more than half of the shingles (repeats count) have it in their hash.
    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    n = len(tokens) - size + 1
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        count = min(BLOCK, n - start)
        hashes = b"".join(digest(s) for s, _ in zip(shingles, range(count)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(count, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprint_column(text: str | Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return compute(text)


class BKTree:
    """Integers under Hamming distance: each child hangs on its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (d := (node[0] ^ value).bit_count()) and (child := node[1].get(d)):
            node = child
        if d:
            node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored values at most ``radius`` bits away; only edges that can lead to one are followed."""
        stack = [self.root] if self.root else []
        while stack:
            found, children = stack.pop()
            d = (found ^ value).bit_count()
            if d <= radius:
                yield found
            if children:
                stack += [child for e in range(max(1, d - radius), d + radius + 1) if (child := children.get(e))]


def _forest(shard: list[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join a shard's close fingerprints, at most one fewer than its members."""
    tree, owner, parent = BKTree(), {}, {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value, doc in shard:
        owner[value] = parent[doc] = doc
        for near in tree.within(value, radius):
            x, y = top(doc), top(owner[near])
            if x != y:
                parent[max(x, y)] = min(x, y)
                yield max(x, y), min(x, y)
        tree.add(value)


def close_pairs(prints: DataFrame, radius: int = 2, shard_rows: int = 5000) -> DataFrame:
    """Links between documents whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row per fingerprint: ``fingerprint, doc_id``. Returns
    ``a, b``, enough links to connect every group and no more than that per shard.

    Two fingerprints within the radius agree on two of ``radius + 2`` blocks
    of bits, so each one joins a shard for every pair of blocks. A shard's
    BK-tree is built where its members meet, since trees over a whole corpus
    outgrow any broadcast. A shard above ``shard_rows`` is dealt out again by
    pieces of its other bits, of which one agrees too.
    """
    blocks = _spans(64, radius + 2)
    pairs = [(i, j) for i in range(len(blocks)) for j in range(i + 1, len(blocks))]
    keys = F.array(*[F.xxhash64(F.lit(n), *[_bits("fingerprint", *blocks[b]) for b in pair])
                     for n, pair in enumerate(pairs)])
    rows = prints.where("doc_id is not null").select("fingerprint", "doc_id", F.posexplode(keys).alias("way", "shard"))
    crowded = saved(rows.groupBy("shard").count().where(F.col("count") > shard_rows).select("shard"), "crowded-shards")
    if not crowded.isEmpty():
        other = [[s for k, b in enumerate(blocks) if k not in pair for s in _halves(b, radius)] for pair in pairs]
        finer = F.element_at(F.array(*[F.array(*[F.xxhash64(F.lit(n), *[_bits("fingerprint", *s) for s in group])
                                                 for n, group in enumerate(_deal(spans, radius + 1))])
                                       for spans in other]), F.col("way") + 1)
        rows = rows.join(crowded.withColumn("crowded", F.lit(True)), "shard", "left").select(
            "fingerprint", "doc_id", F.explode(F.when(F.col("crowded"), F.transform(finer, lambda x: F.xxhash64("shard", x)))
                                               .otherwise(F.array("shard"))).alias("shard"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = rows["shard"].to_numpy() == rows["shard"].iat[-1]
            yield _links(rows[~last], radius)
            held = rows[last]
        if held is not None:
            yield _links(held, radius)

    return (rows.select("shard", "fingerprint", "doc_id").repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(link, "a long, b long"))


def _links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    shared = rows[rows.duplicated("shard", keep=False)]
    shard = shared["shard"].to_numpy()
    members = [(v & (1 << 64) - 1, d) for v, d in zip(shared["fingerprint"].tolist(), shared["doc_id"].tolist())]
    cuts = [*np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]).tolist(), len(shard)] if len(shard) else []
    found = [pair for i, j in zip(cuts, cuts[1:]) for pair in _forest(members[i:j], radius)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _spans(bits: int, parts: int) -> list[tuple[int, int]]:
    """Cut ``bits`` positions into ``parts`` runs of (offset, width)."""
    edges = [bits * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _halves(span: tuple[int, int], radius: int) -> list[tuple[int, int]]:
    return [(span[0] + at, width) for at, width in _spans(span[1], radius + 1)]


def _deal(spans: list, parts: int) -> list[list]:
    return [spans[i::parts] for i in range(parts)]


def _bits(column: str, offset: int, width: int) -> Column:
    return F.shiftrightunsigned(column, offset).bitwiseAND((1 << width) - 1)


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest document id of the group. Null
    and empty texts share fingerprint zero and are linked like any other.
    A row without an id takes its group's id, which is null if no row there has one.
    """
    prints = saved(docs.select("doc_id", fingerprint_column("text", words).alias("fingerprint")), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "different-fingerprints")
    roots = connected_components(close_pairs(classes, radius))
    named = (classes.join(roots, classes["doc_id"] == roots["node"], "left")
             .select("fingerprint", F.coalesce("root", "doc_id").alias("component_id"), "copies"))
    return look_up(prints, saved(named, "fingerprint-groups"), "fingerprint", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Keeps all columns. Rows without an id stay only where their group has no
    id at all, and of rows that repeat an id one stays.
    """
    groups = simhash_groups(docs, words, radius).select("component_id").where("component_id is not null").distinct()
    named = docs.join(groups, docs["doc_id"] == groups["component_id"], "left_semi").dropDuplicates(["doc_id"])
    if docs.where("doc_id is null").isEmpty():
        return named
    known = saved(docs.select("doc_id", fingerprint_column("text", words).alias("fingerprint")), "fingerprints")
    held = known.where("doc_id is not null").select("fingerprint").distinct()
    rest = docs.where("doc_id is null").withColumn("_print", fingerprint_column("text", words))
    rest = rest.join(held, rest["_print"] == held["fingerprint"], "left_anti").dropDuplicates(["_print"])
    return named.union(rest.select(*docs.columns))
