"""Packing, SentencePiece, archives and vector search: exact results and round trips."""

import io
import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from helpers import ODD, docs, prose

from eventide.llm import archives, packing, pieces, search

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
TEXTS = [*[t for _, t in ODD], "Hello  world\n x", "don't  stop   ", "a \n b\n  c \t", "  x 　 y", prose(1, 900), "<|endoftext|> <0x0A> ▁x", "日本語 text",
         "one  <|endoftext|>two <|endoftext|><|endoftext|> "]


@needs_vocabulary
def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    table = docs(spark, list(enumerate(TEXTS)) + [(100 + i, prose(i, 20 + 9 * i)) for i in range(60)])
    ids = {r["doc_id"]: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for r in table.collect()}
    got = packing.pack_documents(table, size=256).orderBy("sequence_id", "offset").collect()
    at, used = {}, {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]]
        assert r["start"] == at.get(r["doc_id"], 0) and r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
        at[r["doc_id"]] = r["start"] + r["length"]
    assert at == {k: len(v) for k, v in ids.items()}
    for r in got:
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 256 and sum(used.values()) > 0.97 * 256 * len(used)
    assert packing.pack_documents(docs(spark, [])).count() == 0


def test_pack_plan_keeps_the_histogram():
    rng = random.Random(2)
    histogram = {n: rng.randint(1, 10 ** 9) for n in range(1, 129)}
    plan, left = packing.shortest_pack_first(histogram, 128), dict(histogram)
    for lengths, packs in plan:
        assert sum(lengths) <= 128
        for n in lengths:
            left[n] -= packs
    assert not any(left.values()) and len(plan) < 1000


@needs_vocabulary
@pytest.mark.parametrize("common_words", [0, 20, 400_000])
def test_piece_ids_equal_the_library_and_decode(spark, common_words):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    encoded = pieces.encode_documents(docs(spark, list(enumerate(TEXTS))), common_words=common_words)
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {i: model.encode(t or "") for i, t in enumerate(TEXTS)}
    back = {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(TEXTS)}


@needs_vocabulary
def test_pieces_of_long_words_come_from_the_lattice_without_a_shuffle(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    texts = ["日本語のテキスト" * 400, "unbreakable" * 90 + " " * 40, *(prose(i, 60) for i in range(60))]
    encoded = pieces.encode_documents(docs(spark, list(enumerate(texts))))
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: model.encode(t) for i, t in enumerate(texts)}
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


@needs_vocabulary
def test_piece_job_decodes_every_text(spark, workdir):
    import hashlib

    from eventide.llm.jobs import piece_ids

    docs(spark, list(enumerate(TEXTS))).write.parquet(f"{workdir}/documents.parquet")
    found = {r["doc_id"]: r["text_sha256"] for r in piece_ids(spark, workdir).collect()}
    assert found == {i: hashlib.sha256((t or "").replace("▁", " ").encode()).hexdigest() for i, t in enumerate(TEXTS)}


class Memory:
    """Reads bytes in place, as an open file of a remote store does."""

    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, count, offset):
        return self.data[offset:offset + count]


def test_zip_directory_with_and_without_zip64():
    for big in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            with z.open("a/stored", "w", force_zip64=big) as f:
                f.write(b"hello" * 9)
            z.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
            for i in range(70_000 if big else 3):
                z.writestr(f"n{i}", b"")
            z.comment = b"note"
        found = archives.zip_members(Memory(out.getvalue()))
        at, size = found["a/stored"]
        assert out.getvalue()[at:at + size] == b"hello" * 9 and "packed" not in found and len(found) == (70_001 if big else 4)


def test_archive_round_trip(spark):
    import base64
    import hashlib

    rows = [(0, "http://a b/", "<p>é</p>"), (3, "u", "<p>é</p>"), (2, None, "<p>é</p>"), (5, "u", None), (4, "u", ""), (9, "u", "x" * 100_000), (-7, "u", "\r\n\r\n"), (None, "u", "lone")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as holder")
    got = {r["page_id"]: tuple(r)[1:] for r in archives.archive_pages(table).collect()}
    last = {0: 3, 2: 3, 4: 5}
    for page, _, html in rows:
        body = (html or "").encode()
        assert got[page] == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if page in last else "response", last.get(page))
    assert archives.archive_pages(table.limit(0)).count() == 0


def test_archives_keep_very_large_ids(spark):
    big = 10 ** 17 + 1
    table = spark.createDataFrame([(big + i, "u", "same" if i % 2 else f"own {i}") for i in range(8)], "page_id long, url string, html string")
    got = {r["page_id"]: r["refers_to"] for r in archives.archive_pages(table).collect()}
    assert got == {big + i: big + 7 if i in (1, 3, 5) else None for i in range(8)}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-900, 900, (700, 12)) * rng.integers(1, 4, (700, 1))
    vectors[50:350] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (None, rows[0][1]), (9999, None)], "vec_id long, vector array<long>")
    asked = [0, 50, 60, 351, 600]
    got = {}
    for r in search.nearest_by_product(table, table.where(table["vec_id"].isin(asked)), k=10, pivots=8).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    for q in asked:
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        assert got[q] == {n + 1: (i, scores[i]) for n, i in enumerate(best)}
    few = search.nearest_by_product(table.where("vec_id < 3"), table.where("vec_id = 1"))
    assert few.count() == 2 and search.nearest_by_product(table.limit(0), table).count() == 0
