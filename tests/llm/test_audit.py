"""Filter interactions against a plain run of the filters in every order."""

import re
from itertools import permutations

from helpers import ODD, docs, prose

from eventide.llm import audit


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}
    return {name for name, bad in found.items() if bad}


def test_adjacent_swaps_reach_every_order():
    order, seen = list("ABCDE"), {"ABCDE"}
    for i in audit.adjacent_swaps(5):
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.add("".join(order))
    assert len(seen) == 120 == len(audit.adjacent_swaps(5)) + 1


def test_every_order_matches_a_plain_run(spark):
    rows = [(i, t, "odd") for i, t in ODD if i is not None and i != 6]
    for i in range(60):
        text = " ".join([prose(i % 23, 150 + 10 * (i % 9)), "UPPER CASE " * (i % 4 * 15), "a b " * (i % 3 * 90), "#" * (i % 5 == 0)])
        rows.append((100 + i, text, ["aa", None, "", "bb"][i % 4]))
    labels = {100 + i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (101, None, None)], "doc_id long, quality int, toxic int")
    earlier, parts = set(), {}
    for doc, text, lang in rows:
        parts.setdefault(lang or "", []).append((failed(text or "", earlier), *labels.get(doc, (0, 0))))
        earlier.add(text or "")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.audit_filters(docs(spark, rows), table).collect()}
    assert len(got) == 120 * 5 * len(parts)
    for part, members in parts.items():
        sums, steps = dict.fromkeys("ABCDE", 0), {}
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                out = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                sums[name] += len(out)
                fails = sum(name in m[0] for m in members)
                steps[order, step] = name, (len(left), len(out), fails - len(out), sum(m[0] == {name} for m in members),
                                            sum(m[1] for m in out), sum(m[2] for m in out))
        for (order, step), (name, counts) in steps.items():
            assert got[part, order, step] == (*counts, sums[name])
    assert audit.audit_filters(docs(spark, []), table).count() == 0
