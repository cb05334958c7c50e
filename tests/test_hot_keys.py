"""Order-dependent jobs give the same rows when hot keys are cut into many small pieces.

At test scale every key fits in one piece; shrinking the piece sizes makes the
jobs carry state across hundreds of bucket and segment borders, as they do
on large inputs.
"""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from eventide.operators import ordered, patterns
ORDERED = ["running_sum", "running_max", "running_max_by", "running_reduce", "running_count", "running_avg",
           "retract_changelog", "over_unbounded", "over_rows", "over_range", "running_top_n", "count_window",
           "sliding_count_window", "jump_alert", "watermark_audit", "watermark_monotonic_windows",
           "late_window_with_side_output", "sql_tumbling_sum", "aggregate_udf", "page_views_running",
           "unique_visitors_running", "pattern_next", "pattern_not_next", "pattern_followed_by",
           "pattern_not_followed_by", "pattern_times", "pattern_times_or_more", "pattern_until", "pattern_greedy",
           "pattern_optional", "pattern_group", "payment_reconciliation", "unreconciled_payments", "order_timeouts",
           "login_failure_bursts", "control_routing", "session_window", "dynamic_session_window", "sustained_rise_alert",
           "ad_conversions", "funnel_conversion", "sensor_hourly_history", "session_gap_report"]


@pytest.fixture()
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(ordered, "SEGMENT_TARGET_ROWS", 100)
    monkeypatch.setattr(ordered, "PREFIX_MIN_WIDTH", 40)
    monkeypatch.setattr(ordered, "PREFIX_TARGET_BUCKETS", 1 << 30)


def test_pieces_are_really_split(spark, data_root, tiny_pieces):
    from eventide.sources.tables import read_table
    df = read_table(spark, os.path.join(data_root, "sf0.01"), "user_behavior")
    assert ordered.plan_segments(df, "ts").count > 100
    assert ordered.plan_prefix(df, "seq").count > 100


def test_null_keys_are_a_key_of_their_own(spark, tiny_pieces):
    from pyspark.sql import functions as F
    rows = [(i, None if i % 3 == 0 else "k", i * 10, i) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    pieces = ordered.plan_prefix(df, "seq")
    assert pieces.count > 1
    out = ordered.prefix_aggregate(df, ["id"], [("s", "sum", F.col("vc"))], pieces=pieces)
    want, totals = {}, {}
    for seq, key, _, vc in rows:
        totals[key] = totals.get(key, 0) + vc
        want[seq] = totals[key]
    assert {r.seq: r.s for r in out.collect()} == want
    nxt = ordered.with_next(df, ["id"], ["vc"], k=1, pieces=ordered.plan_cuts(df, "ts", "seq"))
    got = {r.seq: (r.next1.seq if r.next1 else None) for r in nxt.collect()}
    order = {}
    for seq, key, _, _ in rows:
        order.setdefault(key, []).append(seq)
    expect = {}
    for seqs in order.values():
        for a, b in zip(seqs, seqs[1:] + [None]):
            expect[a] = b
    assert got == expect


def test_cuts_bound_bursts_and_copies(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(ordered, "SEGMENT_TARGET_ROWS", 500)
    # one key: a steady trickle, a burst in one second, and 3,000 copies of one reading time
    trickle = [(i, "hot", i * 1000) for i in range(2000)]
    burst = [(10_000 + i, "hot", 5_000_000 + (i % 1000)) for i in range(3000)]
    copies = [(20_000 + i, "hot", 9_000_000) for i in range(3000)]
    df = spark.createDataFrame(trickle + burst + copies, "seq long, id string, ts long")
    cuts = ordered.plan_cuts(df, "ts", "seq")
    sizes = [r["count"] for r in cuts.assign(df, "ts", "seq", "s").groupBy("s").count().collect()]
    assert max(sizes) <= 1500
    seg = cuts.assign(df, "ts", "seq", "s").orderBy("ts", "seq").select("s").collect()
    assert [r.s for r in seg] == sorted(r.s for r in seg)
    nxt = ordered.with_next(df, ["id"], [], pieces=cuts).select("seq", F.col("next1.seq").alias("n"))
    order = [r.seq for r in df.orderBy("ts", "seq").collect()]
    want = dict(zip(order, order[1:] + [None]))
    assert {r.seq: r.n for r in nxt.collect()} == want


def test_only_heavy_keys_are_cut(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(ordered, "SEGMENT_TARGET_ROWS", 500)
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long")
    assert [r.id for r in ordered.heavy_keys(df, ["id"]).collect()] == ["hot"]
    light = ordered.with_next(df.where("id != 'hot'"), ["id"], [])
    assert light._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {r.seq: r.n for r in ordered.with_next(df, ["id"], []).select("seq", F.col("next1.seq").alias("n")).collect()}
    last, want = {}, {}
    for seq, key, _ in reversed(rows):
        want[seq] = last.get(key)
        last[key] = seq
    assert got == want


def test_a_stray_value_does_not_stretch_pieces(spark, tiny_pieces):
    from pyspark.sql import functions as F
    rows = [(i, 1_700_000_000 + i) for i in range(1, 10_001)]
    size = lambda df, pieces: df.groupBy(pieces.column("ts")).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    plain = spark.createDataFrame(rows, "seq long, ts long")
    stray = spark.createDataFrame([*rows, (0, 0)], "seq long, ts long")
    for plan in (ordered.plan_prefix, ordered.plan_segments):
        assert size(stray, plan(stray, "ts")) <= 1.1 * size(plain, plan(plain, "ts"))


def test_asof_join_meets_one_row_each(spark):
    import random

    from eventide.operators.joins import asof_join
    rng = random.Random(4)
    # made-up clicks, 100,000 of them within one day, and purchases
    clicks = [(i % 7, rng.randrange(86_400), i) for i in range(100_000)] + [(None, 5, 1)]
    buys = [(i % 9, rng.randrange(90_000), i) for i in range(300)] + [(None, 9, 300)]
    a = spark.createDataFrame(buys, "user long, ts long, seq long")
    b = spark.createDataFrame(clicks, "user long, ts long, ad long")
    from pyspark.sql import functions as F
    assert asof_join(a, b, ["user"], ["ad"]).count() == len(buys)
    got = {r.seq: r.last and r.last.ad for r in asof_join(a, b, ["user"], ["ad"], within=3, right_seq=-F.col("ad")).collect()}
    for user, ts, seq in buys:
        near = [(t, -ad) for u, t, ad in clicks if u == user and ts - 3 < t <= ts]
        assert got[seq] == (-max(near)[1] if near else None)


@pytest.mark.parametrize("pattern, options", [
    ("group_twice", {}),
    ("next_is", {}),
    ("next_is", {"negate": True}),
    ("optional_pair_then", {}),
])
def test_large_logs_are_sorted_in_parts_of_bounded_size(spark, monkeypatch, pattern, options):
    monkeypatch.setattr(ordered, "SEGMENT_TARGET_ROWS", 500)
    monkeypatch.setattr(ordered, "TASK_ROWS", 100)
    df = spark.range(3000).selectExpr("id % 300 AS id", "id AS seq", "id AS ts", "if(id % 600 < 300, 'cart', 'buy') AS kind")
    found = getattr(patterns, pattern)(df, ["id"], F.col("kind") == "cart", F.col("kind") == "buy", **options)
    assert found.rdd.getNumPartitions() >= 15


def test_long_runs_of_one_key_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(patterns, "RUN_ENTRIES", 100)
    df = spark.range(300).selectExpr("1 AS id", "id AS seq", "id AS ts")
    runs = patterns.times_within(df, ["id"], F.lit(True), 2, 10)
    assert runs.count() == sum(min(9, 299 - i) for i in range(300))
    assert runs.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize("pattern", ["times_within", "consecutive_runs"])
def test_runs_of_one_dense_moment_are_spread_over_tasks(spark, monkeypatch, pattern):
    monkeypatch.setattr(patterns, "RUN_ENTRIES", 100)
    df = spark.range(100).selectExpr("1 AS id", "id AS seq", "7 AS ts")
    runs = getattr(patterns, pattern)(df, ["id"], F.lit(True), 2, 10)
    sizes = [r["count"] for r in runs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 99 * 100 / 2 and max(sizes) < sum(sizes) / 4
