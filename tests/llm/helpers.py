"""Small document tables that the tests build; all texts are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tas vu del por shi en qua bro".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def docs(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, lang), with columns that operators must not trip over."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", None) for r in rows]
    return (spark.createDataFrame(full, DOCS).selectExpr(
        "*", "1 as score", "'x' as fingerprint", "2 as node", "3 as root", "4 as line", "5 as words", "6 as n", "7 as length"))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x"), (None, "no id at all"), (5, "é 日本 😀\n\n"), (6, "same text here"),
       (6, "same text here"), (7, "a" * 5000), (8, "word " * 3000)]
