"""Learnt operators: language, toxicity, quality and personal data."""

import random
import re

import numpy as np
from helpers import ODD, docs, prose
from pyspark.sql import functions as F

from eventide.llm import language, personal, quality, toxicity

PARTS = {"aa": "the and thing with other over".split(), "bb": "der und nicht schön über auch".split(), "cc": "que para ción mente los donde".split()}


def speech(lang, seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(PARTS[lang]) + rng.choice(["", "", rng.choice(PARTS[lang])]) for _ in range(n))


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    scores, steps = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    total, want, pairs = 0.0, np.zeros((5, 2)), np.zeros((2, 2))
    for code in range(32):
        path = [code >> i & 1 for i in range(5)]
        jumps = [(a, b) for i, (a, b) in enumerate(zip(path, path[1:])) if i != 2]
        p = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(steps[j] for j in jumps))
        total += p
        for i, y in enumerate(path):
            want[i, y] += p
        for j in jumps:
            pairs[j] += p
    labels, moves = language.forward_backward(scores, np.array([3, 2]), steps, want_pairs=True)
    assert np.allclose(labels, want / total) and np.allclose(moves, pairs / total)


def test_language_of_held_out_and_mixed_texts(spark):
    rows = [(i, speech(lang, i), lang) for i in range(300) for lang in [("aa", "bb", "cc")[i % 3]]]
    rows += [(1000 + i, text) for i, (_, text) in enumerate(ODD)] + [(1900, "½ ² Ⅷ ³⁄₄")] + [(2000, speech("aa", 1, 30) + " " + speech("bb", 2, 10))]
    found = {r["doc_id"]: r for r in language.identify_languages(docs(spark, rows), F.col("doc_id") % 5 != 0).collect()}
    held = [r for r in rows if r[0] < 300 and r[0] % 5 == 0]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in held) >= 0.95 * len(held)
    assert found[1000]["lang_pred"] == found[1002]["lang_pred"] == found[1900]["lang_pred"] == "und" and found[1000]["score"] == 0
    assert found[2000]["lang_pred"] == "aa" and 0.6 < found[2000]["score"] < 0.9
    assert {r["lang_pred"] for r in language.identify_languages(docs(spark, ODD), F.lit(True)).collect()} == {"und"}


def test_toxicity_of_disguised_words(spark):
    # Insults stand in for toxic text; the sentences are made up.
    bad = ["stinker", "numbskull", "blockhead"]
    rows = [(i, prose(i, 60) + f" you {bad[i // 5 % 3] if i % 5 == 1 else 'there'} " + prose(i + 999, 9)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 1)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    tests = ["you st1nk3r", "such a s t i n k e r", "NUMB$KULL!!", "you stiiiinker", "bl0ckhead",
             "st" + "i" * 60 + "nker", "n.u.m.b" + "." * 50 + "skull",
             "y o u a r e a s t i n k e r t h e r e", "k a l o a n u m b $ k u l l m 1 r 3 n", "k a l o m i r e n t a s", "fine words only", "", None]
    rows += [(1000 + i, t) for i, t in enumerate(tests)]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs(spark, rows), labels, F.col("doc_id") % 7 != 0).collect()}
    assert [found[1000 + i] >= 0.5 for i in range(len(tests))] == [True] * 9 + [False] * 4
    assert all((found[i] >= 0.5) == (i % 5 == 1) for i in range(0, 400, 7))


def test_spelling_is_learnt_from_unlabelled_texts(spark):
    # "grizzle" stands in for a toxic word; all texts are made up.
    rows = [(i, prose(i, 30) + (" grizzle" if i % 2 else " there")) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    rows += [(100 + i, "zwolk zwolker zwolks " + prose(i, 5)) for i in range(40)]
    model = toxicity.train_character_model(docs(spark, rows))
    assert model.uses("zwo") == 120 and model.uses("^^") == sum(w.isalpha() for _, t in rows for w in t.split())
    assert model.decode("zw0lk") == "zwolk" and model.decode("zwo1k") == "zwolk"
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs(spark, [*rows, (200, "gr1zzle")]), labels, F.lit(True)).collect()}
    assert found[200] >= 0.5 > found[100]


def test_quality_counts_and_verdicts(spark):
    junk = " ".join(w + "***" for w in prose(5, 80).split())
    again = prose(6, 12)
    rows = [(i, "The text of " + prose(i, 60) + ".\nAnd to the end of it, " + prose(i + 500, 30)) for i in range(60)]
    rows += [(100 + i, f"{junk} {i}") for i in range(6)] + [(200, f"{again} {again} x\n{again}\nlast\nlast")] + [(300 + i, t) for i, (_, t) in enumerate(ODD)]
    got = {r["doc_id"]: r for r in quality.judge_quality(docs(spark, rows)).collect()}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = set()
        twice = {w for w in windows if w in seen or seen.add(w)}
        covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered))
        r = got[doc]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert all(got[i]["kept"] for i in range(60)) and not any(got[100 + i]["kept"] for i in range(6))
    assert quality.judge_quality(docs(spark, [])).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in twice) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return (kind == "email" or kind == "ip" and all(int(x) < 256 for x in value.split("."))
            or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15)


def test_personal_data_spans(spark):
    # All addresses, numbers and keys are invented.
    rows = [(i, t) for i, (_, t) in enumerate(ODD)] + [(100 + i, t) for i, t in enumerate([
        "mail a@b.com_x@y.zz or @c.de é😀 x.y@host.example.org.", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.1", "4111 1111 1111 1111 or 4111111111111112",
        "+1 (555) 010-9999, +49 30 123 or +123", "token = \"0123456789abcdef0123456789abcdef\" end", "5-5 5  5" * 50, "7" * 4000, "1 " * 3000,
        "1.2.3.4 " * 600, "a@b.c" * 3])]
    found = {r["doc_id"]: r for r in personal.find_personal_data(docs(spark, rows)).collect()}
    for doc, text in rows:
        want = sorted((m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if passes(kind, m[0]))
        assert [(s["start"], s["kind"], s["end"]) for s in found[doc]["base"]] == [(a, kind, b) for a, _, kind, b in want]
    assert [s["kind"] for s in found[104]["spans"]] == ["secret"]
    clean = {r["doc_id"]: r["text"] for r in personal.without_personal_data(docs(spark, rows)).collect()}
    assert clean[104] == 'token = "[SECRET]" end' and clean[101].startswith("[IP].[IP] and ") and clean[0] is None


def test_personal_data_in_other_spellings(spark):
    # All addresses, numbers and keys are invented.
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = {"call (017) 555-7713 now": "call [PHONE] now", "or 017 555 7713.": "or [PHONE].", "555-010-7713": "[PHONE]",
             f"token={key} end": "token=[SECRET] end", f"API_KEY={key}": "API_KEY=[SECRET]", f"secret={key}==;": "secret=[SECRET];",
             "jo.doe (at) host (dot) example": "[EMAIL]", "jo[at]host.example, hi": "[EMAIL], hi", "from fe80::1 to 2001:db8:0:0:0:0:0:1": "from [IP] to [IP]",
             "4111.1111.1111.1111": "[CARD]", "on 01.02.2024 10.30 at 12:30:45": "on 01.02.2024 10.30 at 12:30:45", "std::ab (at) 5 pm": "std::ab (at) 5 pm"}
    rows = list(enumerate(texts))
    clean = {r["doc_id"]: r["text"] for r in personal.without_personal_data(docs(spark, rows)).collect()}
    assert [clean[i] for i, _ in rows] == list(texts.values())
    assert all(not r["base"] for r in personal.find_personal_data(docs(spark, rows)).collect())
