"""Finding personal data: broad generators propose spans, boosted trees choose among them."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.quality import let
from eventide.llm.store import saved

KINDS = ["email", "ip", "card", "phone", "secret"]
LOCAL = "[A-Za-z0-9._%+-]"
# A span starts where a run of its characters starts, or right after the span before it,
# and runs are taken whole, so that long runs are read once.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # "=" only ends a value, so that a name before it stays outside.
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+={0,2}+",
}
# What a text must contain for a pattern to match at all.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "secret": r"[A-Za-z0-9_/+-]{20}"}
# The same data in other spellings: "name (at) host (dot) org", IPv6, cards with other separators, phone numbers without "+".
AT, DOT, GROUP = r"\s?[\[(]\s?(?i:at)\s?[\])]\s?", r"(?:\.|\s?[\[(]\s?(?i:dot)\s?[\])]\s?)", "[0-9A-Fa-f]{1,4}"
WIDER = {
    "email": rf"(?<!{LOCAL}){LOCAL}++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    "ip": rf"(?<![\w:])(?=[A-Fa-f:]*+[0-9])(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![\w:])",
    "card": r"(?<![0-9])[0-9]{4}(?:(?:[./_\t]|[\x20-]{2,3})[0-9]{4}){3}(?![0-9])",
    # An area code in brackets or after a 0, or three groups; no dates.
    "phone": (r"(?<![\w+./-])(?<![0-9]\x20)(?![0-3]?[0-9][./-][0-3]?[0-9][./-][0-9]{4})"
              r"(?:\([0-9]{2,5}\)[\x20.-]?|0[0-9]{1,4}[\x20./-]?|[0-9]{3}[.-](?=[0-9]{3}[.-][0-9]{4}))"
              r"[0-9]{2,8}(?:[\x20.-][0-9]{2,8}){0,4}(?!\w|[.-][0-9])"),
}
WIDER_NEEDS = {"email": AT, "ip": r"[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:", "card": r"[0-9]{4}[./_\t\x20-]{1,3}[0-9]{4}",
               "phone": r"\([0-9]{2,5}\)|0[0-9]|[0-9]{3}[.-][0-9]{3}"}
ASSIGNED = r"(?i)(?:key|token|secret|passw(?:or)?d|pwd|auth)[\"']?\s*[:=]\s*[\"']?$"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
SPAN = "array<struct<kind:string,start:int,end:int,plain:boolean,checked:boolean,features:int>>"
STEP = 256


def _ends(sizes: Column) -> Column:
    """Running totals of an array, in steps so that long arrays stay cheap."""
    def by_step(s: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor((F.size(s) - 1) / STEP).cast("int"))
        heads = F.aggregate(
            F.transform(steps, lambda n: F.aggregate(F.slice(s, n * STEP + 1, STEP), F.lit(0), lambda a, x: a + x)),
            F.array(F.lit(0)), lambda a, x: F.array_append(a, F.element_at(a, -1) + x))
        return let(heads, lambda h: F.transform(s, lambda _, i: F.get(h, F.floor(i / STEP).cast("int")) + F.aggregate(
            F.slice(s, F.floor(i / STEP).cast("int") * STEP + 1, i % STEP + 1), F.lit(0), lambda a, x: a + x)))

    return let(sizes, lambda s: F.when(F.size(s) == 0, F.array().cast("array<int>")).otherwise(by_step(s)))


def _checked(kind: str, plain: bool, value: Column, before: Column) -> Column:
    """Whether a match passes its kind's own check; a secret's is the name it is assigned to."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$") if plain else F.lit(True),
            "card": F.length(digits).between(12, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False)),
            "phone": F.length(digits).between(9, 15), "secret": before.rlike(ASSIGNED)}[kind]


FEATURES = ["digits_under_9", "digits_12_to_19", "digits_over_19", "separated", "letters", "hexadecimal",
            "length_over_30", "after_space_or_quote", "before_word_end", "after_number"]


def _features(value: Column, before: Column, after: Column) -> Column:
    """Format and context of a candidate as bits, in the order of ``FEATURES``."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    bits = [digits < 9, digits.between(12, 19), digits > 19, value.rlike(r"[0-9][\x20().-]+[0-9]"), value.rlike("[G-Zg-z]"),
            value.rlike("^[0-9a-fA-F]+$"), F.length(value) > 30, (before == "") | before.rlike("[\\s\"'(|]$"),
            (after == "") | after.rlike("^[\\s\"',.;:!?)|]"), before.rlike(r"[0-9][\s.-]?$")]
    return reduce(lambda a, b: a + b, [F.when(b, 1 << i).otherwise(0) for i, b in enumerate(bits)])


def _proposed(text: Column, kind: str, plain: bool = True) -> Column:
    """All matches of a kind, in its ``plain`` spelling or the wider ones, with their places, check and features."""
    pattern, needs = (PATTERNS[kind], NEEDS[kind]) if plain else (WIDER[kind], WIDER_NEEDS[kind])

    def spans(found: Column, gaps: Column) -> Column:
        ends = _ends(F.transform(found, lambda m, i: F.length(m) + F.length(gaps[i])))

        def span(m: Column, i: Column, end: Column) -> Column:
            before, after = F.right(gaps[i], F.lit(24)), F.left(gaps[i + 1], F.lit(1))
            return F.struct(F.lit(kind).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), F.lit(plain).alias("plain"),
                            _checked(kind, plain, m, before).alias("checked"), _features(m, before, after).alias("features"))

        return let(ends, lambda e: F.transform(found, lambda m, i: span(m, i, e[i])))

    matches = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                  lambda found: let(F.split(text, pattern, -1), lambda gaps: spans(found, gaps)))
    return F.when(text.rlike(needs), matches.cast(SPAN)).otherwise(F.array().cast(SPAN))


def candidates(text: str | Column = "text") -> Column:
    """Overlapping candidate spans of every kind; offsets count code points and ends are exclusive."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    found = [*[_proposed(body, kind) for kind in KINDS], *[_proposed(body, kind, plain=False) for kind in WIDER]]
    return F.when(body.rlike(rf"[0-9@]|{AT}"), F.concat(*found)).otherwise(F.array().cast(SPAN))


def boost(patterns: dict[tuple[str, int], tuple[int, int]], rounds: int = 30, rate: float = 0.3) -> list[tuple]:
    """Gradient-boosted trees of two levels over counted candidates.

    ``patterns`` maps (kind, feature bits) to the numbers of candidates that
    passed and failed their check. A tree is ``(test, (test, leaf, leaf),
    (test, leaf, leaf))``; a test is a feature's number, or a kind, and its first branch is taken when it holds.
    """
    tests = [*range(len(FEATURES)), *KINDS]
    holds = {t: {p for p in patterns if (p[0] == t if isinstance(t, str) else p[1] >> t & 1)} for t in tests}
    score, trees = dict.fromkeys(patterns, 0.0), []

    def sums(group: set) -> tuple[float, float]:
        return sum(slope[p] for p in group), sum(curve[p] for p in group)

    def gain(group: set) -> float:
        g, h = sums(group)
        return g * g / (h + 1)

    def best(group: set):
        return max(tests, key=lambda t: gain(group & holds[t]) + gain(group - holds[t]))

    for _ in range(rounds if patterns else 0):
        chance = {p: 1 / (1 + math.exp(-score[p])) for p in patterns}
        slope = {p: good - (good + bad) * chance[p] for p, (good, bad) in patterns.items()}
        curve = {p: (good + bad) * chance[p] * (1 - chance[p]) for p, (good, bad) in patterns.items()}
        top, sides = best(set(patterns)), []
        for side in (holds[top], set(patterns) - holds[top]):
            test, leaves = best(side), []
            for leaf in (side & holds[test], side - holds[test]):
                g, h = sums(leaf)
                leaves.append(rate * g / (h + 1))
                for p in leaf:
                    score[p] += leaves[-1]
            sides.append((test, *leaves))
        trees.append((top, *sides))
    return trees


def tree_score(trees: list[tuple], kind: str, features: int) -> float:
    holds = lambda t: kind == t if isinstance(t, str) else features >> t & 1
    total = 0.0
    for top, yes, no in trees:
        test, a, b = yes if holds(top) else no
        total += a if holds(test) else b
    return 1 / (1 + math.exp(-total))


def calibrate(trees: list[tuple], patterns: dict[tuple[str, int], tuple[int, int]], precision: float) -> list[tuple[str, int]]:
    """Patterns to redact: for each kind those above the lowest threshold that keeps ``precision`` of checked candidates."""
    chosen, by_kind = [], defaultdict(list)
    for (kind, features), counts in patterns.items():
        by_kind[kind].append((tree_score(trees, kind, features), features, counts))
    for kind, rows in by_kind.items():
        rows.sort(reverse=True)
        good = total = keep = 0
        for n, (_, _, (passed, failed)) in enumerate(rows, 1):
            good, total = good + passed, total + passed + failed
            if good >= precision * total and (n == len(rows) or rows[n][0] < rows[n - 1][0]):
                keep = n
        chosen += [(kind, features) for _, features, _ in rows[:keep]]
    return sorted(chosen)


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Spans of personal data and secrets in every text.

    Reads ``doc_id`` and ``text``; a null text counts as empty. Returns one
    row per input row: ``doc_id``, ``base`` (e-mail and IP addresses, card and
    phone numbers in plain spelling that pass their own checks) and ``spans``,
    which adds secrets, other spellings that pass, and what the trees choose
    from the other candidates; phone numbers without "+" are left to the trees. Both are arrays of ``kind,
    start, end`` by start and then in the order of ``KINDS``; offsets count
    code points and ends are exclusive. An added span never overlaps a base one.

    Trees learn from all candidates which formats and contexts go with a
    passed check. Candidates are counted by kind and feature bits, 5,120
    combinations at most, and only those counts reach the driver.
    """
    proposed = saved(docs.select("doc_id", candidates().alias("found")), "candidates")
    counted = (proposed.select(F.explode("found").alias("c")).groupBy("c.kind", "c.features")
               .agg(F.count_if("c.checked").alias("passed"), F.count("*").alias("n")).collect())
    patterns = {(r["kind"], r["features"]): (r["passed"], r["n"] - r["passed"]) for r in counted}
    chosen = calibrate(boost(patterns), patterns, precision)
    picked = F.array(*[F.lit(f"{kind}:{features}") for kind, features in chosen]).cast("array<string>")
    place = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"),
                               s["end"].alias("end"))
    plain = lambda spans: F.transform(F.array_sort(F.transform(spans, place)), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["order"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    is_base = lambda s: s["checked"] & s["plain"] & (s["kind"] != "secret")
    base = F.filter("found", is_base)
    more = F.filter("found", lambda s: ~is_base(s) & (
        s["checked"] & (s["kind"] != "phone") | F.array_contains(picked, F.concat_ws(":", s["kind"], s["features"].cast("string")))))
    apart = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (proposed.withColumn("base", base).withColumn("more", more)
            .select("doc_id", plain(F.col("base")).alias("base"), plain(F.concat("base", apart)).alias("spans")))


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in square brackets; of overlapping spans the first names the whole."""
    def join(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        added = F.concat(text.substr(state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.array_append(state["parts"], added)).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, join, lambda s: F.concat(F.array_join(s["parts"], ""), text.substr(s["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by tags such as ``[EMAIL]``.

    Keeps all rows and columns. Spans are found again from the text of each
    row, so rows without an id or with a repeated one are redacted like any other.
    """
    found = find_personal_data(docs.select("text", F.xxhash64("text", F.lit(1)).alias("doc_id")), precision)
    spans = found.where(F.size("spans") > 0).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_key"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_key", F.xxhash64("text", F.lit(1))).join(spans, "_key", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    return joined.withColumn("text", text).select(*docs.columns)
