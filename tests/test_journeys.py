"""Funnel and history at exact time bounds; all rows are made up."""

from eventide.plans import journeys

DAY, WEEK, HOUR = 86_400_000, 604_800_000, 3_600_000


def test_funnel_at_exact_bounds(spark):
    steps = {1: [("download", 0), ("install", DAY - 1), ("uninstall", DAY - 1 + WEEK)],  # kept: gone after exactly a week
             2: [("download", 0), ("install", DAY)],  # a day later is too late
             3: [("download", 5), ("install", 5)],  # at the same time is not after
             4: [("download", 0), ("install", 9), ("uninstall", 9)],  # nor is this uninstall
             5: [("download", 0), ("install", 9), ("uninstall", 8 + WEEK)],
             6: [("download", 0), ("install", 9), ("uninstall", 10), ("install", 11)],  # the second install stays
             7: [("install", 1), ("download", 2)]}
    rows = [(n, user, kind, None if user % 2 else "shop", ts) for user, events in steps.items() for n, (kind, ts) in enumerate(events)]
    table = spark.createDataFrame(rows + rows, "seq long, user_id long, behavior string, channel string, ts long")
    got = {r["channel"]: tuple(r)[1:] for r in journeys.app_funnel(table).collect()}
    assert got == {None: (4, 2, 1, 0.25), "shop": (3, 2, 2, 2 / 3)}


def test_history_fills_silent_hours(spark):
    rows = [(1, "a", 10, 5), (2, "a", 9, 7), (3, "a", 3 * HOUR, 1), (4, "a", 4 * HOUR - 1, None), (5, "b", -1, 2), (6, "c", 0, None)]
    found = journeys.unbroken_history(spark.createDataFrame(rows, "seq long, id string, ts long, vc int")).orderBy("id", "hour_start").collect()
    assert [tuple(r) for r in found] == [("a", 0, 2, 5, 7, 6.0, 5), ("a", HOUR, 0, None, None, None, 5), ("a", 2 * HOUR, 0, None, None, None, 5),
                                         ("a", 3 * HOUR, 1, 1, 1, 1.0, 1), ("b", -HOUR, 1, 2, 2, 2.0, 2)]
