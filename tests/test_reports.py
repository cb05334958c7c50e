"""Reports on small rows, against a plain search where SQL would compare all pairs; all rows are made up."""

import os
import random

from eventide.operators import ordered
from eventide.plans import reports


def by_search(rows, within=600):
    """Campaigns found by following links from failure to failure."""
    left, found = {r[0]: r for r in rows if r[3] == "fail"}, []
    while left:
        todo, group = [left.popitem()[1]], []
        while todo:
            one = todo.pop()
            group.append(one)
            near = [s for s, r in left.items() if abs(r[4] - one[4]) <= within and (r[1] == one[1] or r[2] and r[2] == one[2])]
            todo += [left.pop(s) for s in near]
        if len(group) > 1:
            seqs, users, ips, _, times = zip(*group)
            found.append((min(seqs), min(times), max(times), len(group), len(set(users)), len(set(ips) - {None})))
    return sorted(found)


def test_campaigns_equal_a_search_over_links(spark):
    draw = random.Random(5)
    rows = [(n, draw.randrange(40), draw.choice([None, *"abcdefghijklmnop"]), draw.choice(["fail", "fail", "success"]),
             draw.choice([draw.randrange(90_000), 600 * draw.randrange(150)])) for n in range(400)]
    table = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, ts long")
    assert sorted(map(tuple, reports.attack_campaigns(table).collect())) == by_search(rows)


def test_campaign_at_exact_gap(spark):
    rows = [(1, 1, "a", "fail", 0), (2, 2, "a", "fail", 600), (3, 3, "a", "fail", 1201), (4, 4, None, "fail", 0), (5, 5, None, "fail", 0)]
    table = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, ts long")
    assert [tuple(r) for r in reports.attack_campaigns(table).collect()] == [(1, 0, 600, 2, 2, 1)]


def test_installed_base_follows_the_last_event_of_a_day(spark):
    day = 86_400_000
    rows = [(1, 1, "install", "shop", 5), (2, 1, "uninstall", "web", 5), (3, 1, "install", None, day), (4, 1, "install", "shop", 3 * day),
            (5, 2, "install", "shop", 3 * day)]
    table = spark.createDataFrame(rows, "seq long, user_id long, behavior string, channel string, ts long")
    got = {(r["channel"], r["day"].day): tuple(r)[2:] for r in reports.installed_base(table).collect()}
    assert got == {("shop", 1): (0, 0, 0), ("shop", 2): (0, 0, 0), ("shop", 3): (0, 0, 0), ("shop", 4): (2, 2, 0),
                   (None, 1): (0, 0, 0), (None, 2): (1, 1, 0), (None, 3): (1, 0, 0), (None, 4): (0, 0, 1)}


def test_reports_on_empty_tables(spark):
    logins = spark.createDataFrame([], "seq long, user_id long, ip string, event_type string, ts long")
    events = spark.createDataFrame([], "seq long, user_id long, behavior string, channel string, ts long")
    assert reports.attack_campaigns(logins).count() == reports.installed_base(events).count() == 0


def test_repeated_load_changes_nothing(spark, data_root, workdir):
    base = os.path.join(data_root, "odd")
    load = lambda: reports.daily_warehouse_report(spark, base, "repeated_load", f"{workdir}/store")
    first = sorted(load().collect())
    rows = spark.table("repeated_load.order_log").count()
    assert sorted(load().collect()) == first and rows > 0
    assert spark.newSession().table("repeated_load.order_log").count() == rows


def unusual(rows, before=3, least=10, times=10):
    """Unusual levels found by walking over each sensor's readings in order."""
    first, found = {}, []
    for seq, key, ts, level in sorted(rows, key=lambda r: r[0]):
        if level is not None:
            first.setdefault((key, ts, level), seq)
    for sensor in {key for key, _, _ in first}:
        own = sorted(((ts, seq, level) for (key, ts, level), seq in first.items() if key == sensor), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        for i in range(before, len(own)):
            last = [level for _, _, level in own[i - before:i]]
            normal = sorted(last)[before // 2]
            spread = sorted(abs(level - normal) for level in last)[before // 2]
            if abs(own[i][2] - normal) > max(least, times * spread):
                found.append((own[i][1], sensor, own[i][0], own[i][2], normal, spread))
    return sorted(found)


def test_unusual_levels_are_planned_from_the_readings_as_read(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(n, draw.choice([None, "a", "a", "b", "c"]), draw.choice([None, *range(60)]), draw.choice([None, 5, 6, 7, 7, 400])) for n in range(900)]
    table = spark.createDataFrame([*rows, *((n + 900, *r) for n, *r in rows[::3])], "seq long, id string, ts long, vc int")
    counted, count = [], type(table).count
    monkeypatch.setattr(type(table), "count", lambda d: counted.append(d._jdf.queryExecution().optimizedPlan().toString()) or count(d))
    for most in (1 << 20, 500):  # in the second run all sensors meet in more tasks
        monkeypatch.setattr(ordered, "SEGMENT_TARGET_ROWS", most)
        assert sorted(map(tuple, reports.unusual_levels(table, before=3).collect()), key=lambda r: r[0]) == unusual(rows)
    assert len(counted) == 2 and not any("Aggregate" in plan for plan in counted)  # copies are not sought for a count
