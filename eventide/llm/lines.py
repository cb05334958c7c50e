"""Fuzzy deduplication of text lines: MinHash candidates, exact Jaccard checks, union-find groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.skew import look_up
from eventide.llm.store import saved
from eventide.operators.components import connected_components

SHINGLE = 7  # characters
BANDS, ROWS = 10, 4  # two lines of similarity 0.8 share a band with probability 0.995
MORE_BANDS = 20  # for lines of crowded buckets, where the probability is to be 0.99997
PREVIOUS = 4  # links from each member of a bucket to its neighbours, beside the one to the first member
CHUNK = 1 << 16  # characters whose shingles are in memory at a time
WORDS = 16  # 64-bit numbers in a line's bitmap
TEXTS = 1000  # texts or lines taken out of a batch at a time
BLOCK = 1 << 16  # lines of a bucket that one task compares with each other

FACTORS = np.random.default_rng(7).integers(1, 1 << 31, MORE_BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.random.default_rng(8).integers(1, 1 << 62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lines' character shingles in one array, and how many each line has.

    A line shorter than a shingle is padded to the length of one.
    """
    padded = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    counts = np.fromiter(map(len, padded), np.int64, len(padded)) - (SHINGLE - 1)
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    two = chars[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[1:]
    four = two[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + two[2:]
    seven = four[:-3] * np.uint64(0x165667B19E3779F9) + four[3:]
    seven = (seven ^ (seven >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return seven[np.arange(counts.sum()) + np.repeat((SHINGLE - 1) * np.arange(len(lines)), counts)], counts


def _runs(sizes: list[int]) -> Iterator[slice]:
    """Cut a list of texts with the given lengths so that each part has about ``CHUNK`` characters."""
    ends = np.cumsum(np.array(sizes, np.int64))
    first = 0
    while first < len(sizes):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        yield slice(first, last)
        first = last


def band_keys(lines: list[str], bands: int = BANDS) -> np.ndarray:
    """MinHash band keys, one row of ``bands`` per line."""
    out = np.empty((len(lines), bands), np.uint64)
    for part in _runs([*map(len, lines)]):
        hashes, counts = _shingles(lines[part])
        hashes, starts = (hashes >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
        for band in range(bands):
            key = np.full(len(counts), band, np.uint64)
            for row in range(ROWS):
                low = np.minimum.reduceat(hashes * FACTORS[band * ROWS + row], starts)
                key = (key ^ (key >> np.uint64(31))) * MIX[row] + low
            out[part, band] = key
    return out


def _different(hashes: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different hashes of each owner, numbered from 0, and the owners.

    An owner's number takes the place of the lowest bits of its hashes, so that
    plain numbers are sorted.
    """
    bits = owners.bit_length()
    low, high = np.uint64(bits), np.uint64(64 - bits)
    keys = np.sort(owner.astype(np.uint64) << high | hashes >> low)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys << low, (keys >> high).astype(np.int64)


def jaccard(a: list[str], b: list[str]) -> list[float]:
    """Similarity of the shingle sets of each pair of lines."""
    out = []
    for part in _runs([len(x) + len(y) for x, y in zip(a, b)]):
        pairs = len(a[part])
        hashes, counts = _shingles(a[part] + b[part])
        line = np.repeat(np.arange(2 * pairs), counts)
        # The lowest bit that stays tells the sides of a pair apart.
        side = np.uint64(1 << pairs.bit_length())
        hashes, pair = _different(np.where(line < pairs, hashes & ~side, hashes | side), line % pairs, pairs)
        new = np.append(True, (hashes[1:] | side != hashes[:-1] | side) | (pair[1:] != pair[:-1]))
        either = np.bincount(pair[new], minlength=pairs)
        out += ((np.bincount(pair, minlength=pairs) - either) / either).tolist()
    return out


def _neighbours(bucket: np.ndarray, line: np.ndarray) -> pd.DataFrame:
    """Candidate pairs in rows sorted by bucket: each line with its bucket's first and with those just before it.

    ``crowded`` marks the pairs of buckets in which these are not all pairs.
    """
    if len(bucket):  # most lines are alone in their bucket
        same = np.r_[False, bucket[1:] == bucket[:-1], False]
        shared = same[1:] | same[:-1]
        bucket, line = bucket[shared], line[shared]
    if not len(bucket):
        return pd.DataFrame({"a": line, "b": line, "crowded": np.empty(0, bool)})
    place = np.arange(len(bucket))
    head = np.maximum.accumulate(np.where(np.r_[True, bucket[1:] != bucket[:-1]], place, 0))
    crowded = np.bincount(head, minlength=len(bucket))[head] > PREVIOUS + 1
    pairs = [np.stack([line, line[head], crowded])]
    for lag in range(1, PREVIOUS + 1):
        near = place[place - lag > head]
        pairs.append(np.stack([line[near], line[near - lag], crowded[near]]))
    a, b, crowded = np.concatenate(pairs, axis=1)
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b), "crowded": crowded > 0})[a != b].drop_duplicates()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band rows of each batch's different lines.

    A bucket crowded within the batch sends on only its first members; the
    others are linked here, so that a very common passage stays small in the shuffle.
    Rows with ``a`` and ``b`` equal are members, the others are links.
    """
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        lines: dict[int, str] = {}
        for text, ids in zip(batch.column("text").to_pylist(), batch.column("ids").to_pylist()):
            lines.update(zip(ids, text.split("\n")))
        lines = {k: v for k, v in lines.items() if v and not v.isspace()}
        if not lines:
            continue
        ids = np.repeat(np.fromiter(lines, np.int64, len(lines)), BANDS)
        buckets = band_keys(list(lines.values())).ravel().view(np.int64)
        order = np.argsort(buckets, kind="stable")
        buckets, ids = buckets[order], ids[order]
        place = np.arange(len(ids))
        rank = place - np.maximum.accumulate(np.where(np.r_[True, buckets[1:] != buckets[:-1]], place, 0))
        sent = rank < 2 * PREVIOUS
        yield pa.RecordBatch.from_arrays([buckets[sent], ids[sent], ids[sent]], ["bucket", "a", "b"])
        if not sent.all():
            crowded = np.isin(buckets, buckets[~sent])
            linked = _neighbours(buckets[crowded], ids[crowded])
            a, b = linked["a"].to_numpy(), linked["b"].to_numpy()
            yield pa.RecordBatch.from_arrays([a ^ b, a, b], ["bucket", "a", "b"])


def _pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn sorted band rows into candidate pairs, holding a few rows of the bucket that is open."""
    bucket = line = np.empty(0, np.int64)
    for batch in batches:
        done = (batch["a"] != batch["b"]).to_numpy()
        yield batch.loc[done, ["a", "b"]].assign(crowded=True)
        bucket = np.concatenate([bucket, batch["bucket"].to_numpy()[~done]])
        line = np.concatenate([line, batch["a"].to_numpy()[~done]])
        yield _neighbours(bucket, line)
        if len(bucket):
            open_from = int(np.searchsorted(bucket, bucket[-1]))
            keep = np.unique([open_from, *range(max(open_from, len(bucket) - PREVIOUS), len(bucket))])
            bucket, line = bucket[keep], line[keep]


def _distinct(lines: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different shingle hashes of a few lines at a time, line after line, and how many each line has."""
    for at in range(0, len(lines), TEXTS):
        texts = lines.slice(at, TEXTS).to_pylist()
        for part in _runs([*map(len, texts)]):
            hashes, counts = _shingles(texts[part])
            hashes, row = _different(hashes, np.repeat(np.arange(len(counts)), counts), len(counts))
            yield hashes, np.bincount(row, minlength=len(counts))


def _buckets(lines: pa.Array) -> pa.Array:
    """The buckets of each line, in ``MORE_BANDS`` bands."""
    keys = [band_keys(lines.slice(at, TEXTS).to_pylist(), MORE_BANDS).ravel() for at in range(0, len(lines), TEXTS)]
    return pa.ListArray.from_arrays(np.arange(len(lines) + 1, dtype=np.int32) * MORE_BANDS, np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64))


def _bitmaps(lines: pa.Array) -> pa.Array:
    """Number of different shingles of each line, and a bitmap in which each of them turns one of 1024 bits over."""
    sizes, maps = [np.empty(0, np.int64)], [np.empty((0, WORDS), np.int64)]
    for hashes, counts in _distinct(lines):
        places = np.repeat(np.arange(len(counts)) * (64 * WORDS), counts) + (hashes >> np.uint64(54)).astype(np.int64)
        turns = np.bincount(places, minlength=len(counts) * 64 * WORDS).astype(np.uint8) & 1
        sizes.append(counts)
        maps.append(np.packbits(turns.reshape(len(counts), -1), axis=1).view(np.int64))
    columns = np.concatenate(maps).T
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                                      ["size", *(f"m{i}" for i in range(WORDS))])


def _bitmap(lines: str) -> Column:
    return F.arrow_udf(_bitmaps, "size long, " + ", ".join(f"m{i} long" for i in range(WORDS)))(lines)


def _near_maps(rows: pd.DataFrame, share: float) -> pd.DataFrame:
    """Pairs of lines of one block but different groups whose bitmaps differ in at most ``share`` of their shingles.

    Rows are sorted by ``block`` and ``root``; each is compared with those of the later groups of its block.
    """
    line, root, size, block = (rows[c].to_numpy() for c in ("line", "root", "size", "block"))
    maps = np.ascontiguousarray(rows[[f"m{i}" for i in range(WORDS)]].to_numpy()).view(np.uint64)

    def run_ends(new: np.ndarray) -> np.ndarray:
        return np.r_[np.flatnonzero(new)[1:], len(new)][np.cumsum(new) - 1]

    new_block = np.r_[True, block[1:] != block[:-1]]
    later = run_ends(new_block | np.r_[True, root[1:] != root[:-1]])
    others = run_ends(new_block) - later
    found = [np.empty((2, 0), np.int64)]
    for part in _runs(others.tolist()):
        n = others[part]
        i = np.repeat(np.arange(part.start, part.start + len(n)), n)
        j = np.arange(len(i)) + np.repeat(later[part] - (np.cumsum(n) - n), n)
        most = (size[i] + size[j]) * share + 1e-6
        near = np.abs(size[i] - size[j]) <= most
        i, j, most = i[near], j[near], most[near]
        near = np.bitwise_count(maps[i] ^ maps[j]).sum(axis=1) <= most
        found.append(np.stack([line[i[near]], line[j[near]]]))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()


def _links_between_groups(pairs: DataFrame, texts: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Candidate pairs that crowded buckets did not compare and that may join two groups.

    Within a bucket the compared pairs connect all members, so a bucket can
    only hide a link if some compared pair lies in two groups. The lines of
    such groups are dealt to more buckets than before, and there all lines of
    different groups are compared by their bitmaps. Only pairs near enough
    leave the task, so that data moved grow with the lines, not with their pairs.
    """
    root = lambda side: F.coalesce(f"root_{side}", side)
    known = (pairs.where("crowded").join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
             .select("a", "b", root("a").alias("root_a"), root("b").alias("root_b")))
    known = saved(known, "crowded-lines")
    members = known.select(F.explode(F.array(F.struct(F.col("a").alias("line"), F.col("root_a").alias("root")),
                                             F.struct(F.col("b").alias("line"), F.col("root_b").alias("root")))).alias("m")).select("m.*").distinct()
    apart = known.where("root_a != root_b").select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct()
    members = members.join(apart, "root", "left_semi").join(texts, "line")
    members = saved(members.select("line", "root", F.arrow_udf(_buckets, "array<long>")("words").alias("buckets"), _bitmap("words").alias("map")),
                    "crowded-members")
    placed = members.select(F.explode("buckets").alias("bucket"), "line", "root", "map.*")
    mixed = (placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low != high").select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts")))
    # Lines of a very large bucket are cut into parts, and each two parts meet in a block of their own.
    own, other = F.expr("pmod(line, parts)"), F.explode(F.expr("sequence(0, parts - 1)"))
    blocks = (placed.join(mixed, "bucket").select("*", own.alias("own"), other.alias("other"))
              .withColumn("block", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
              .drop("bucket", "parts", "own", "other"))
    share = (1 - similarity) / (1 + similarity)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # of the block that is open
        for batch in (b for b in batches if len(b)):
            block = batch["block"].to_numpy()
            open_from = int(np.searchsorted(block, block[-1]))
            if open_from or held and held[0]["block"].iat[0] != block[-1]:
                yield _near_maps(pd.concat([*held, batch.iloc[:open_from]]), share)
                held = []
            held.append(batch.iloc[open_from:])
        if held:
            yield _near_maps(pd.concat(held), share)

    return blocks.repartition("block").sortWithinPartitions("block", "root").mapInPandas(compare, "a long, b long").distinct()


def line_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group equal and nearly equal lines of all documents.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per line that is not blank: ``doc_id, line_no`` (from 0), ``first_doc_id,
    first_line_no`` (the first line of its group by document id and position)
    and ``kept``, true for that first line alone. Of rows repeated with their
    id, one line is still kept. Null texts have no lines. Lines of rows
    without an id are matched when equal, not when merely similar, and come last.

    Two lines are linked when their sets of seven-character shingles have a
    Jaccard similarity of at least ``similarity``, checked on the texts of the
    pairs that MinHash bands propose and whose bitmaps of shingles allow it. A bucket of many lines compares each with
    a few others; where that leaves several groups in one bucket, their lines are
    compared again with all of other groups, so that no link is lost to crowding.
    A line is known by its 64-bit hash.
    """
    pieces = F.split("text", "\n", -1)
    source = docs.select("doc_id", "text").where("text is not null")
    hashed = F.transform(pieces, lambda line: F.xxhash64(line))
    lines = (source.select("doc_id", F.posexplode(F.transform(pieces, lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line))))
                           .alias("line_no", "line")).where("line is not null"))
    lines = saved(lines.withColumn("row", F.monotonically_increasing_id()), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line_no", "row")
    firsts = saved(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "different-lines")

    bands = source.select("text", hashed.alias("ids")).mapInArrow(_sketch, "bucket long, a long, b long")
    pairs = (bands.repartition("bucket").sortWithinPartitions("bucket", "a").mapInPandas(_pair_up, "a long, b long, crowded boolean")
             .groupBy("a", "b").agg(F.max("crowded").alias("crowded")))
    pairs = saved(pairs, "line-pairs")

    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(firsts, "line")
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("line", "first.line_no")).alias("wanted")))
    found = F.flatten(F.transform(F.array(pieces), lambda all_lines: F.transform(
        "wanted", lambda w: F.struct(w["line"].alias("line"), F.get(all_lines, w["line_no"]).alias("words")))))
    texts = (source.join(wanted, "doc_id").select(F.explode(found).alias("f")).select("f.*")
             .where("xxhash64(words) = line").dropDuplicates(["line"]))
    texts = saved(texts, "line-texts")

    maps = saved(texts.select("line", _bitmap("words").alias("map")), "line-bitmaps")
    # Each bit in which two maps differ stands for at least one shingle that only one of the lines has.
    apart = sum(F.bit_count(F.col(f"map_a.m{i}").bitwiseXOR(F.col(f"map_b.m{i}"))) for i in range(WORDS))
    allowed = (F.col("map_a.size") + F.col("map_b.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = ((x.slice(at, TEXTS).to_pylist() for x in (a, b)) for at in range(0, len(a), TEXTS))
        return pa.array([s >= similarity for part in parts for s in jaccard(*part)], pa.bool_())

    def similar(likely: DataFrame) -> DataFrame:
        return (likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .where(alike("text_a", "text_b")).select("a", "b"))

    likely = (pairs.select("a", "b").join(maps.toDF("a", "map_a"), "a").join(maps.toDF("b", "map_b"), "b")
              .where(apart <= allowed).select("a", "b"))
    roots = connected_components(similar(likely))
    more = saved(similar(_links_between_groups(pairs, texts, roots, similarity)), "links-between-groups")
    if not more.isEmpty():
        roots = connected_components(more.union(roots))
    rooted = firsts.join(roots, firsts["line"] == roots["node"], "left").select(
        "line", F.coalesce("root", "line").alias("root"), "first", "copies", F.col("root").isNotNull().alias("linked"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"), F.sum("copies").alias("size")).where("size > 1")
    groups = rooted.join(heads, "root").select("line", "head", "copies")
    return (look_up(lines, saved(groups, "line-groups"), "line", "copies", "left").select(
        "doc_id", "line_no",
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("first_doc_id"),
        F.coalesce("head.line_no", "line_no").alias("first_line_no"),
        (F.col("head").isNull() | (F.col("head.row") == F.col("row"))).alias("kept")))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every group of similar lines kept only where it first occurs.

    Adds nothing and keeps all columns. A document whose every line was
    repeated elsewhere is dropped; blank, empty and null texts stay as they
    are, as do rows without an id. Copies of a whole row, id included, are
    treated alike, since telling them apart is no matter of lines.
    """
    elsewhere = "doc_id is not null and (first_doc_id, first_line_no) != (doc_id, line_no)"
    gone = (line_groups(docs, similarity).where(elsewhere)
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_gone")))

    @F.arrow_udf("string")
    def rest(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for at in range(0, len(texts), TEXTS):
            part = []
            for text, numbered in zip(texts.slice(at, TEXTS).to_pylist(), numbers.slice(at, TEXTS).to_pylist()):
                dropped = set(numbered or [])
                part.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped) if dropped else None)
            out.append(pa.array(part, pa.string()))
        return pa.concat_arrays(out)

    rest = rest.asNondeterministic()  # else the filter on the new text would run it a second time, in a worker of its own
    joined = docs.join(gone, docs["doc_id"] == gone["_doc"], "left").withColumn("_gone", F.when(F.col("text").isNotNull(), F.col("_gone")))
    changed = rest(F.when(F.col("_gone").isNotNull(), F.col("text")), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(changed)
    return (joined.withColumn("text", text).where(F.col("_gone").isNull() | F.col("text").rlike(r"\S"))
            .select(*[F.col(c) for c in docs.columns]))
