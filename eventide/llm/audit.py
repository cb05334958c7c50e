"""How text filters overlap: what each of them removes in every possible order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.quality import SPACE, let
from eventide.llm.store import saved

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")
Counts = tuple[int, int, int]  # documents, good ones, toxic ones
NOTHING = (0, 0, 0)


class Diagram:
    """Decision diagram over filters, with counts of documents.

    A node is a triple: the branch of documents that pass the filter of its
    level, the branch of those that fail it, and the counts of both. Ends have
    no branches, a branch that no document takes is None, and equal nodes are one object.
    """

    def __init__(self, order: str, counts: dict[frozenset[str], Counts]):
        self.order, self.nodes = list(order), {}
        self.top = self._build(0, counts)

    def _node(self, passed, failed, counts: Counts | None = None):
        if counts is None:
            if passed is None and failed is None:
                return None
            counts = tuple(map(sum, zip(_counts(passed), _counts(failed))))
        return self.nodes.setdefault((passed, failed, counts), (passed, failed, counts))

    def _build(self, level: int, counts: dict[frozenset[str], Counts]):
        if not counts:
            return None
        if level == len(self.order):
            return self._node(None, None, *counts.values())
        name = self.order[level]
        return self._node(self._build(level + 1, {f: n for f, n in counts.items() if name not in f}),
                          self._build(level + 1, {f: n for f, n in counts.items() if name in f}))

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one, which changes no node below and only the counts between."""
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]
        self.top = self._swapped(self.top, level)

    def _swapped(self, node, levels: int):
        if node is None:
            return None
        passed, failed, _ = node
        if levels:
            return self._node(self._swapped(passed, levels - 1), self._swapped(failed, levels - 1))
        both, first = passed[:2] if passed else (None, None)
        second, neither = failed[:2] if failed else (None, None)
        return self._node(self._node(both, second), self._node(first, neither))

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Along the path of documents that pass all filters: each filter, what it keeps and what it removes."""
        node = self.top
        for name in self.order:
            passed, failed = node[:2] if node else (None, None)
            yield name, _counts(passed), _counts(failed)
            node = passed


def _counts(node) -> Counts:
    return node[2] if node else NOTHING


def adjacent_swaps(n: int) -> list[int]:
    """Places at which neighbours change, one after the other, to go through all orders of ``n`` things."""
    if n < 2:
        return []
    out: list[int] = []
    for turn, place in enumerate([*adjacent_swaps(n - 1), None]):
        down = turn % 2 == 0  # the last thing wanders to the front, then back
        out += range(n - 2, -1, -1) if down else range(n - 1)
        if place is not None:
            out.append(place + down)
    return out


def audit_part(part: str, filters: str, counts: dict[frozenset[str], Counts]) -> pd.DataFrame:
    """All steps of all orders of ``filters``, given the counts of documents by the set of filters they fail."""
    diagram, found = Diagram(filters, counts), []
    for place in [None, *adjacent_swaps(len(filters))]:
        if place is not None:
            diagram.swap(place)
        order = "".join(diagram.order)
        found += [(order, step, name, kept[0], *removed) for step, (name, kept, removed) in enumerate(diagram.steps(), 1)]
    out = pd.DataFrame(found, columns=["filter_order", "step", "name", "kept", "removed", "good_lost", "toxic_lost"])
    # A filter that comes first removes all that fail it, and one that comes last removes what fails nothing else.
    fails = out[out["step"] == 1].groupby("name")["removed"].first()
    alone = out[out["step"] == len(filters)].groupby("name")["removed"].first()
    return out.assign(part=part, redundant=out["name"].map(fails) - out["removed"], unique_fails=out["name"].map(alone),
                      shapley=out.groupby("name")["removed"].transform("sum"))


def text_failures(text: str = "text") -> Column:
    """Letters of the filters that a text fails: A under 200 words, B under half of them different,
    C over 3 % capitals A-Z, D a symbol of ``#$%&*|``."""
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, f"[{SPACE}]+"), lambda w: w != "")
    when = lambda failed, name: F.when(failed, name).otherwise("")
    of_words = let(words, lambda w: F.concat(
        when(F.size(w) < 200, "A"), when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), "B")))
    capitals = F.length(F.regexp_replace(body, "[^A-Z]+", ""))
    return F.concat(of_words, when(100 * capitals > 3 * F.length(body), "C"), when(body.rlike("[#$%&*|]"), "D"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five text filters remove from each language's documents, at every step of all 120 orders.

    Reads ``doc_id, text, lang`` of ``docs`` and ``doc_id, quality, toxic`` of
    ``labels``. The filters are those of ``text_failures``, and E: the same text
    exists under a smaller id. Null texts count as empty, and a null
    language is the part named by the empty string. Rows without an id fail E
    never; an id labelled twice has each label that any of its rows gives.

    Returns ``part, filter_order, step`` and, for the filter of that step:
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing it, but removed
    earlier), ``unique_fails`` (failing it alone), ``good_lost`` and
    ``toxic_lost`` (removed here, by label) and ``shapley``, what it removes summed over all orders.

    Spark counts documents by part and set of failed filters, 32 sets at most;
    each part's counts become a decision diagram, whose levels are swapped
    pairwise until every order has been on top.
    """
    body = F.coalesce("text", F.lit(""))
    judged = saved(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures().alias("failed"),
                               F.unhex(F.md5(body.cast("binary"))).alias("digest")), "filter-failures")
    firsts = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    number = lambda marked: F.sum(F.coalesce(F.col(marked), F.lit(False)).cast("long"))
    counts = (judged.join(marks, "doc_id", "left").join(firsts, ["doc_id", "digest"], "left")
              .groupBy("part", F.concat("failed", F.when(copy, "E").otherwise("")).alias("failed"))
              .agg(F.count("*").alias("n"), number("good").alias("good"), number("toxic").alias("toxic")))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        found = zip(rows["failed"], zip(*(rows[c].tolist() for c in ("n", "good", "toxic"))))
        return audit_part(rows["part"].iat[0], "ABCDE", {frozenset(failed): n for failed, n in found})

    names = [field.split()[0] for field in STEPS.split(", ")]
    return counts.groupBy("part").applyInPandas(lambda rows: audit(rows)[names], STEPS)
