"""Near-duplicate documents and lines against brute-force versions."""

import random
import re
import time

import pyarrow as pa
import xxhash
from helpers import ODD, docs, prose
from pyspark.sql import functions as F

from eventide.llm import lines, simhash
from eventide.llm.store import saved


def groups(n, linked):
    top = list(range(n))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    for a, b in linked:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_match_brute_force(spark):
    rows = list(ODD)
    for i in range(60):
        text = prose(i % 20, 200)
        words = text.split(" ")
        if i >= 20:
            words[i % 50] = f"changed{i // 40}"
        rows.append((100 + i, " ".join(words)))
    prints = [plain_fingerprint(t) for _, t in rows]
    top = groups(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2])
    smallest = {}
    for (doc, _), g in zip(rows, top):
        smallest[g] = min(smallest.get(g, 10 ** 9), doc if doc is not None else 10 ** 9)
    want = sorted((doc or -1, f"{p:016x}", smallest[g] if smallest[g] < 10 ** 9 else -1) for (doc, _), p, g in zip(rows, prints, top))
    got = simhash.simhash_groups(docs(spark, rows)).collect()
    assert sorted((r["doc_id"] or -1, r["fingerprint"], -1 if r["component_id"] is None else r["component_id"]) for r in got) == want
    assert simhash.simhash_groups(docs(spark, [])).count() == 0


def test_crowded_shards_lose_no_link(spark):
    rng = random.Random(5)
    base = rng.getrandbits(63)
    values = sorted({base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(400)})
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint long, doc_id long")
    want = groups(len(values), [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2])
    for limit in (5000, 10):
        found = [(r["a"], r["b"]) for r in simhash.close_pairs(table, 2, limit).collect()]
        assert groups(len(values), found) == want


def test_one_document_stays_per_group(spark):
    text = prose(1, 100)
    kept = simhash.without_near_duplicates(docs(spark, [(3, text), (2, text), (2, text), (9, prose(2, 100)), (None, text), (None, "alone here")]))
    assert sorted(kept.select("doc_id").toPandas()["doc_id"].fillna(-1)) == [-1, 2, 9]
    assert "score" in kept.columns


def test_similarity_of_lines_matches_sets(monkeypatch):
    texts = ["a", "ab" * 9, "x" * 40, "x" * 7, "😀" * 8, prose(1, 30), prose(1, 29), prose(1, 30)[5:], prose(2, 200)]
    a, b = [x for x in texts for _ in texts], texts * len(texts)
    shingles = lambda t: {t[i:i + 7] for i in range(max(1, len(t) - 6))}
    want = [len(shingles(x) & shingles(y)) / len(shingles(x) | shingles(y)) for x, y in zip(a, b)]
    for chunk in (1, 500, lines.CHUNK):
        monkeypatch.setattr(lines, "CHUNK", chunk)
        assert lines.jaccard(a, b) == want
        sizes = [row["size"] for row in lines._bitmaps(pa.array(texts)).to_pylist()]
        assert sizes == [len(shingles(t)) for t in texts]


def test_line_groups_match_brute_force(spark):
    rng = random.Random(9)
    base = [prose(i, 30) for i in range(12)]
    rows = list(ODD)
    for i in range(40):
        chosen = rng.sample(base, 3)
        chosen[0] = chosen[0].replace("ka", "KA", 1) if i % 2 else chosen[0]
        rows.append((100 + i, "\n".join([*chosen, "", f"only line of document number {i * 7919}"])))
    places = {}
    for doc, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.strip() and doc is not None:
                places.setdefault(line, (doc, n))
    names = list(places)
    sets = [{x[i:i + 7] for i in range(max(1, len(x) - 6))} for x in names]
    top = groups(len(names), [(i, j) for i in range(len(names)) for j in range(i)
                              if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])])
    first = {}
    for name, g in zip(names, top):
        first[g] = min(first.get(g, places[name]), places[name])
    got = lines.line_groups(docs(spark, rows)).where("doc_id is not null").collect()
    text_of = {doc: (text or "").split("\n") for doc, text in rows}
    for r in got:
        group = top[names.index(text_of[r["doc_id"]][r["line_no"]])]
        assert (r["first_doc_id"], r["first_line_no"]) == first[group]
    assert sum(r["kept"] for r in got) == len(first)
    assert lines.line_groups(docs(spark, [])).count() == 0


def test_crowded_buckets_of_lines_lose_no_link(spark):
    rng = random.Random(13)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    common, texts = letters(160), []
    for _ in range(150):
        own = letters(34)
        texts += [common + own, common + own[:28] + letters(6)]
    rng.shuffle(texts)
    sets = [{x[i:i + 7] for i in range(len(x) - 6)} for x in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.85 * len(sets[i] | sets[j])]
    want = groups(len(texts), linked)
    assert 100 < len(set(want)) < 200
    got = lines.line_groups(docs(spark, list(enumerate(texts))).repartition(3), similarity=0.85).collect()
    assert {r["doc_id"]: r["first_doc_id"] for r in got} == dict(enumerate(want))


def test_lines_of_crowded_buckets_leave_only_near_pairs(spark, monkeypatch):
    rng = random.Random(17)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    x, y, z = letters(200), letters(200), letters(200)
    texts = []
    for base in (x + y, x + z, y + z):  # every two families have half of their text in common
        for _ in range(40):
            at = rng.randrange(len(base))
            texts.append(base[:at] + "#" + base[at + 1:])
    texts += [(x + y)[:380] + letters(20), (y + z)[20:] + letters(20)]  # near to the first and to the last family
    roots = [i // 40 * 40 if i < 120 else i for i in range(len(texts))]
    pairs = spark.createDataFrame([(i, i - 1, True) for i in range(1, len(texts))], "a long, b long, crowded boolean")
    table = spark.createDataFrame(list(enumerate(texts)), "line long, words string")
    linked = spark.createDataFrame([(i, r) for i, r in enumerate(roots) if i != r], "node long, root long")
    want = {(120, i) for i in range(40)} | {(121, i) for i in range(80, 120)}
    for block in (lines.BLOCK, 9):
        monkeypatch.setattr(lines, "BLOCK", block)
        assert {tuple(r) for r in lines._links_between_groups(pairs, table, linked, 0.8).collect()} == want


def test_near_copies_need_no_second_pass(spark, monkeypatch):
    rng = random.Random(1)
    base = prose(3, 60)
    rows = []
    for i in range(3000):
        at = rng.randrange(len(base))
        rows.append((i, base[:at] + rng.choice("xyzw") + base[at + 1:]))
    sizes, keep = {}, lines.saved

    def saved(df, name):
        table = keep(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(lines, "saved", saved)
    found = lines.line_groups(docs(spark, rows))
    assert found.where("kept").count() == 1 and found.where("first_doc_id = 0").count() == 3000
    assert sizes["links-between-groups"] == sizes["crowded-members"] == 0


def test_texts_are_cut_once(spark):
    repeated = "a passage that several documents have in common"
    rows = [(1, repeated), (2, f"{repeated}\nown text"), (2, None), (3, repeated)]
    out = lines.without_repeated_lines(docs(spark, rows)).select("doc_id", "text")
    assert out._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(tuple, out.collect()), key=str) == [(1, repeated), (2, "own text"), (2, None)]


def test_repeated_lines_leave_the_texts(spark):
    line = prose(4, 20)
    out = lines.without_repeated_lines(docs(spark, [(1, f"{line}\nfirst of all"), (2, f"second text\n\n{line}"), (3, line), (4, None), (5, "")]))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: f"{line}\nfirst of all", 2: "second text\n", 4: None, 5: ""}


def test_saved_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: {f for f in files.getAllFiles().mkString("|").split("|") if "shuffle_" in f}
    before = held()
    saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while held() - before and time.monotonic() < deadline:  # they are removed in the background
        time.sleep(0.2)
    assert not held() - before
