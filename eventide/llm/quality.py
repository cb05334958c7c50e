"""Quality filtering by weak supervision: rules vote, expectation-maximisation weighs them."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.store import saved

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
# Very common short words of the languages in view; text without any is unlikely to be prose.
FUNCTION_WORDS = ["the", "and", "of", "to", "in", "is", "that", "de", "la", "le", "les", "et", "des", "que", "en", "el",
                  "los", "un", "una", "y", "der", "die", "das", "und", "ist", "mit", "von", "zu"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur twice or more, the first occurrence included."""
    def covered(hashes: Column) -> Column:
        windows = F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + n) for n in range(1, WINDOW)])),
                          1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

        def count(found: Column) -> Column:
            ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            places = let(ranked, lambda r: F.sort_array(F.transform(F.filter(
                F.transform(r, lambda s, k: F.struct(s["i"].alias("i"), (
                    F.coalesce(F.get(r, k - 1)["h"] == s["h"], F.lit(False))
                    | F.coalesce(F.get(r, k + 1)["h"] == s["h"], F.lit(False))).alias("twice"))),
                lambda s: s["twice"]), lambda s: s["i"])))
            return let(places, lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW))).cast("long")),
                F.lit(0).cast("long"), lambda total, n: total + n))

        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(count(w)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), covered)


def text_measures(text: str = "text") -> Column:
    """Struct of a text's counts; all are 0 for a null text."""
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    long = lambda c, name: c.cast("long").alias(name)
    of_words = let(words, lambda w: F.struct(
        long(F.size(w), "n_words"), long(F.length(F.array_join(w, "")), "word_chars"), long(_repeated_words(w), "n_repeat_words"),
        long(F.size(F.array_intersect(F.array_distinct(F.transform(w, lambda x: F.lower(x))),
                                      F.array(*map(F.lit, FUNCTION_WORDS)))), "n_function_words"),
        long(F.size(F.filter(w, lambda x: x.rlike(r"^\p{L}+[.,;:!?]?$"))), "n_plain_words")))
    of_lines = let(lines, lambda x: F.struct(
        long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                    long(F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")), "n_symbols"),
                    long(F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")), "n_capitals"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Votes of each rule on the measures: 1 for good text, -1 for bad, 0 to abstain."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(F.col("n_symbols") > 0.1 * words, F.col("n_symbols") < 0.02 * words),
        "capitals": _vote(F.col("n_capitals") > 0.4 * chars, F.col("n_capitals") < 0.15 * chars),
        "repeats": _vote(F.col("n_repeat_words") > 0.15 * words, F.col("n_repeat_words") == 0),
        "lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), (F.col("n_dup_lines") == 0) & (F.col("n_lines") > 1)),
        "word_length": _vote(~(chars / words).between(2.5, 12), (chars / words).between(3, 9)),
        "plain_words": _vote(F.col("n_plain_words") < 0.7 * words, F.col("n_plain_words") > 0.9 * words),
        "function_words": _vote((F.col("n_function_words") == 0) & (words > 50), F.col("n_function_words") >= 3),
    }


def estimate_quality(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of good text for each pattern of votes, by expectation-maximisation.

    Each rule has its own chances of voting for, against or not at all on good
    and on bad text. At the start good text hardly ever fails a rule, and bad
    text fails some of them; the chances are then re-estimated from all
    documents, and a little of the start stays as a prior.
    """
    if not patterns:
        return {}
    size, total = len(next(iter(patterns))), sum(patterns.values())
    start = {True: {1: 0.77, 0: 0.2, -1: 0.03}, False: {1: 0.4, 0: 0.2, -1: 0.4}}
    chance = {good: [dict(start[good]) for _ in range(size)] for good in (True, False)}
    share, belief = 0.7, {}
    for _ in range(rounds):
        for votes in patterns:
            odds = math.log(share / (1 - share)) + sum(
                math.log(chance[True][j][v] / chance[False][j][v]) for j, v in enumerate(votes))
            belief[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
        share = min(0.999, max(0.001, sum(n * belief[v] for v, n in patterns.items()) / total))
        for good in (True, False):
            weight = {v: n * (belief[v] if good else 1 - belief[v]) for v, n in patterns.items()}
            prior = 0.02 * total
            for j in range(size):
                for vote in (1, 0, -1):
                    seen = sum(w for v, w in weight.items() if v[j] == vote)
                    chance[good][j][vote] = (seen + prior * start[good][vote]) / (sum(weight.values()) + prior)
    return belief


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measure every text and keep those that are probably good.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of them in
    repeated passages), ``quality`` and ``kept``. Null and empty texts have
    counts of 0 and fail. ``quality`` is the probability of good text given
    the votes of all rules. The corpus is counted by vote pattern, of which
    seven rules have 2,187 at most, and only those counts reach the driver.
    """
    measured = docs.select("doc_id", text_measures().alias("m")).select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals")
    rules = rule_votes()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    voted = saved(measured.select("*", failed.alias("base_failed"), F.array(*rules.values()).alias("votes")), "quality-votes")
    patterns = {tuple(r["votes"]): r["count"] for r in voted.where("not base_failed").groupBy("votes").count().collect()}
    belief = F.lit(0.0)
    if quality := estimate_quality(patterns):
        table = F.create_map(*[F.lit(x) for votes, p in quality.items() for x in (",".join(map(str, votes)), p)])
        belief = F.coalesce(F.element_at(table, F.array_join(F.col("votes").cast("array<string>"), ",")), F.lit(0.0))
    return voted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        belief.alias("quality"), (~F.col("base_failed") & (belief >= least)).alias("kept"))
