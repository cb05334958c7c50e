"""Small hand-built cases: boundaries, ties and first rows of the operators."""

from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.operators import running as R
from eventide.operators import windows as W
from eventide.operators.alerts import jump_alert, sustained_rise_alert
from eventide.operators.joins import asof_route, match_once
from eventide.operators.lateness import classify_lateness, late_window_results
from eventide.operators.topn import running_top_n
from eventide.plans.orders import login_bursts, order_watch

READINGS = "seq long, id string, ts long, vc int"


def sensor_sql_rows(spark):
    # p falls and rises in two groups of seconds; q has two lone readings
    rows = [(1, "p", 2000, 7), (2, "q", 5000, 6), (3, "p", 3000, 4), (4, "p", 7000, 9), (5, "q", 11000, 2),
            (6, "p", 8000, 1)]
    return spark.createDataFrame(rows, READINGS)


def by_key(df, key, col, order="seq"):
    out = {}
    for r in df.orderBy(order).collect():
        out.setdefault(r[key], []).append(r[col])
    return out


def test_running_aggregates(spark):
    df = sensor_sql_rows(spark)
    assert by_key(R.running_sum(df, ["id"], "vc"), "id", "running_sum") == {"p": [7, 11, 20, 21], "q": [6, 8]}
    avg = by_key(R.running_avg(df, ["id"], "vc"), "id", "avg_vc")
    assert [round(x, 6) for x in avg["p"]] == [7, 5.5, round(20 / 3, 6), 5.25]
    assert by_key(running_top_n(df, ["id"], "vc", 3, "top3"), "id", "top3")["p"][-1] == [9, 7, 4]
    ch = R.retract_changelog(df, ["id"], "vc").orderBy("seq", "step").collect()
    p = [(r.is_add, r.total) for r in ch if r.id == "p"]
    assert p == [(True, 7), (False, 7), (True, 11), (False, 11), (True, 20), (False, 20), (True, 21)]


def test_running_max_and_max_by_ties(spark):
    df = spark.createDataFrame([(1, "k", 1, 5), (2, "k", 2, 9), (3, "k", 3, 9)], READINGS)
    last = R.running_max(df, ["id"], "vc", keep_first=["ts"]).orderBy("seq").collect()[-1]
    assert (last.first_ts, last.max_vc) == (1, 9)
    first = R.running_max_by(df, ["id"], "vc", ["seq", "ts"], keep="first").orderBy("seq").collect()[-1]._held
    later = R.running_max_by(df, ["id"], "vc", ["seq", "ts"], keep="last").orderBy("seq").collect()[-1]._held
    assert (first.ts, later.ts) == (2, 3)


def test_analytic_windows(spark):
    df = sensor_sql_rows(spark)
    assert by_key(W.over_rows(df, "id", "ts", "vc"), "id", "sum_vc") == {"p": [7, 11, 20, 14], "q": [6, 8]}
    assert by_key(W.over_range(df, "id", "ts", "vc", 2000), "id", "sum_vc") == {"p": [7, 11, 9, 10], "q": [6, 2]}
    ties = spark.createDataFrame([(1, "k", 1000, 1), (2, "k", 1000, 2)], READINGS)
    assert [r.sum_vc for r in W.over_unbounded(ties, "id", "ts", "vc").collect()] == [3, 3]
    top = W.top_n_ranked(spark.createDataFrame([(1, "k", 1, 7), (2, "k", 2, 7), (3, "k", 3, 3)], READINGS),
                         ["id"], "vc", 2).orderBy("rank").collect()
    assert [(r.vc, r["rank"]) for r in top] == [(7, 1), (7, 2)]


def _windows(df):
    return sorted((r.id, r.window_start // 1000, r.window_end // 1000, r.sum_vc) for r in df.collect())


def test_group_windows(spark):
    df = sensor_sql_rows(spark)
    aggs = W.count_and_sum("vc")
    assert _windows(W.tumbling_window(df, ["id"], "ts", 3000, aggs)) == [
        ("p", 0, 3, 7), ("p", 3, 6, 4), ("p", 6, 9, 10), ("q", 3, 6, 6), ("q", 9, 12, 2)]
    assert _windows(W.sliding_window(df, ["id"], "ts", 3000, 2000, aggs)) == [
        ("p", 0, 3, 7), ("p", 2, 5, 11), ("p", 6, 9, 10), ("p", 8, 11, 1), ("q", 4, 7, 6), ("q", 10, 13, 2)]
    assert _windows(W.session_window(df, ["id"], "ts", 2000, aggs)) == [
        ("p", 2, 5, 11), ("p", 7, 10, 10), ("q", 5, 7, 6), ("q", 11, 13, 2)]
    dyn = W.session_window(df, ["id"], "ts", F.col("vc") * F.lit(1000), aggs)
    assert _windows(dyn) == [("p", 2, 16, 21), ("q", 5, 13, 8)]
    cw = W.count_window(df, ["id"], 2, [F.sum("vc").alias("s")]).collect()
    assert sorted((r.id, r.s) for r in cw) == [("p", 10), ("p", 11), ("q", 8)]
    seven = spark.createDataFrame([(i, "k", i, 1) for i in range(1, 8)], READINGS)
    assert W.count_window(seven, ["id"], 5, [F.sum("vc").alias("s")]).count() == 1
    scw = W.sliding_count_window(df, ["id"], "vc", 5, 2).collect()
    assert sorted((r.id, r.sum_vc) for r in scw) == [("p", 11), ("p", 21), ("q", 8)]


def test_jump_alert_starts_from_zero(spark):
    alerts = jump_alert(sensor_sql_rows(spark), ["id"], "vc", 6, 0).collect()
    assert sorted((r.id, r.vc) for r in alerts) == [("p", 1), ("p", 7)]


def test_sustained_rise(spark):
    rows = [(1, "k", 0, 1), (2, "k", 2000, 2), (3, "k", 6000, 3), (4, "k", 7000, 3)]
    out = sustained_rise_alert(spark.createDataFrame(rows, READINGS), ["id"], "vc").collect()
    assert [(r.alert_at, r.armed_seq) for r in out] == [(5000, 1)]
    single = sustained_rise_alert(spark.createDataFrame([(1, "k", 0, 1)], READINGS), ["id"], "vc").collect()
    assert [r.alert_at for r in single] == [5000]


def _brute_rise(rows, delay=5000):
    out = []
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    for key, rs in by.items():
        last, deadline, armed = None, None, None
        for seq, _, ts, vc in rs:
            if vc is None:
                continue
            if deadline is not None and deadline <= ts:
                out.append((key, deadline, armed))
                deadline = None
            if last is None or vc > last:
                if deadline is None:
                    deadline, armed = ts + delay, seq
            else:
                deadline = None
            last = vc
        if deadline is not None:
            out.append((key, deadline, armed))
    return sorted(out)


def test_sustained_rise_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    rows, t = [], 0
    for seq in range(1, 400):
        t += rng.choice([0, 500, 1000, 2000, 4000])
        rows.append((seq, rng.choice(["x", "y"]), t + rng.choice([0, 0, -1500]), rng.choice([None, *range(8)])))
    got = sustained_rise_alert(spark.createDataFrame(rows, READINGS), ["id"], "vc").collect()
    assert sorted((r.id, r.alert_at, r.armed_seq) for r in got) == _brute_rise(rows)


EVENTS = "seq long, k string, ts long, vc int, s string"


def sensor_pattern_rows(spark):
    # one event a second; the level rises by 5 each time
    return spark.createDataFrame([(n, "key", n, 5 * n, kind) for n, kind in enumerate("ABAABB", 1)], EVENTS)


def test_contiguity_patterns(spark):
    df = sensor_pattern_rows(spark)
    a, b = F.col("s") == "A", F.col("s") == "B"
    assert sorted((r.seq, r.next_seq) for r in P.next_is(df, ["k"], a, b).collect()) == [(1, 2), (4, 5)]
    assert sorted(r.seq for r in P.next_is(df, ["k"], a, b, negate=True).collect()) == [3]
    assert sorted((r.seq, r.then_seq) for r in P.followed_by(df, ["k"], a, b).collect()) == [(1, 2), (3, 5), (4, 5)]
    anyb = P.followed_by_any(df, ["k"], a, b, 100).collect()
    assert sorted((r.first_seq, r.then_seq) for r in anyb) == [
        (1, 2), (1, 5), (1, 6), (3, 5), (3, 6), (4, 5), (4, 6)]
    assert len(P.combinations(df, ["k"], a, 100).collect()) == 3
    cond = (a & (F.col("vc") > 15)) | (F.col("ts") < 3)
    assert sorted(r.seq for r in P.select_stage(df, cond).collect()) == [1, 2, 4]


def test_loop_patterns(spark):
    df = sensor_pattern_rows(spark)
    a = F.col("s") == "A"
    twice = sorted(tuple(r.seqs) for r in P.times(df, ["k"], a, 2, 2).collect())
    assert twice == [(1, 3), (3, 4)]
    more = sorted(tuple(r.seqs) for r in P.times_within(df, ["k"], a, 2, 100).collect())
    assert more == [(1, 3), (1, 3, 4), (3, 4)]
    until = P.times_within(df, ["k"], a, 2, 100, stop=F.col("vc") >= 20).collect()
    assert [tuple(r.seqs) for r in until] == [(1, 3)]
    runs = P.consecutive_runs(df, ["k"], a, 2, 100).collect()
    assert [(r.first_seq, r.last_seq) for r in runs] == [(3, 4)]
    opt = P.optional_pair_then(df, ["k"], a, F.col("s") == "B").collect()
    assert sorted((r.cart1_seq or 0, r.cart2_seq or 0, r.then_seq) for r in opt) == [(0, 0, 2), (0, 0, 5), (0, 0, 6),
                                                                                      (3, 4, 5)]
    grp = P.group_twice(df, ["k"], a, F.col("s") == "B").collect()
    assert [(r.cart1_seq, r.buy1_seq, r.cart2_seq, r.buy2_seq) for r in grp] == [(1, 2, 4, 5)]


def test_greedy_loop(spark):
    # three in a row, then the only event whose level is 9
    df = spark.createDataFrame([(n, "key", 2 * n, 9 if n == 5 else 1, kind) for n, kind in enumerate("BAAAB", 1)], EVENTS)
    out = P.greedy_loop_then(df, ["k"], F.col("s") == "A", F.col("vc") == 9, 2, 3).collect()
    assert sorted((r.first_seq, r.last_seq, r.next_seq) for r in out) == [(2, 4, 5), (3, 4, 5)]


def test_within_is_strict(spark):
    df = spark.createDataFrame([(1, "key", 10, 0, "A"), (2, "key", 13, 0, "B"), (3, "key", 20, 0, "A"), (4, "key", 22, 0, "B")],
                               EVENTS)
    out = P.next_is(df, ["k"], F.col("s") == "A", F.col("s") == "B", within=3).collect()
    assert [(r.seq, r.next_seq) for r in out] == [(3, 4)]


def test_login_bursts_exclude_span_of_two(spark):
    rows = [(1, 7, "ip", "fail", 0), (2, 7, "ip", "fail", 1), (3, 7, "ip", "fail", 2)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, ts long")
    out = login_bursts(df).collect()
    assert sorted((r.first_seq, r.last_seq) for r in out) == [(1, 2), (2, 3)]


def test_order_watch_edges(spark):
    schema = "seq long, order_id long, event_type string, tx_id string, ts long"
    other = spark.createDataFrame([(1, 1, "create", None, 0), (2, 1, "refund", None, 10), (3, 1, "pay", "t", 20)], schema)
    assert order_watch(other).count() == 0
    at_bound = spark.createDataFrame([(1, 2, "create", None, 0), (2, 2, "pay", "t", 900)], schema)
    assert [r.status for r in order_watch(at_bound).collect()] == ["timeout"]


def test_match_once_consumes_rows(spark):
    left = spark.createDataFrame([(1, "k", 1), (2, "k", 2), (5, "k", 5)], "seq long, key string, ts long")
    right = spark.createDataFrame([(3, "k", 3), (4, "k", 4)], "seq long, key string, ts long")
    pairs, unpaired = match_once(left, right, ["key"])
    assert sorted((r.left_seq, r.right_seq) for r in pairs.collect()) == [(2, 3), (5, 4)]
    assert [(r.side, r.seq) for r in unpaired.collect()] == [("left", 1)]


def test_control_routing_both_paths(spark):
    data = spark.createDataFrame([(1, "s", 10), (3, "s", 30), (5, "s", 50)], "seq long, id string, ts long")
    ctl = spark.createDataFrame([(2, 20, "1"), (4, 40, "x")], "seq long, ts long, value string")
    for limit in (10, 0):
        out = asof_route(data, ctl, "value", {"1": "route_1", "2": "route_2"}, "default", broadcast_max_rows=limit)
        assert [r.route for r in out.orderBy("seq").collect()] == ["default", "route_1", "default"]


def test_allowed_lateness(spark):
    # seconds 1, 7, 2, 10, 3 in arrival order; window 5 s, disorder 2 s, lateness 3 s
    rows = [(1, "k", 1000, 1), (2, "k", 7000, 1), (3, "k", 2000, 1), (4, "k", 10000, 1), (5, "k", 3000, 1)]
    df = classify_lateness(spark.createDataFrame(rows, READINGS), "ts", 5000, 2000, 3000)
    out = late_window_results(df, ["id"], "vc").where("window_start = 0").collect()
    res = sorted((r.kind, r.version if r.version is not None else -1, r.readings or 0) for r in out)
    assert res == [("dropped", -1, 0), ("result", 0, 1), ("result", 1, 2)]


def test_python_and_sql_table_functions_agree(spark, data_root):
    import os

    from eventide.plans.sensors import lateral_udtf
    base = os.path.join(data_root, "odd")
    a = sorted(map(tuple, lateral_udtf(spark, base).collect()))
    b = sorted(map(tuple, lateral_udtf(spark, base, python=True).collect()))
    assert a == b and len(a) > 0


def test_id_with_a_final_newline_has_no_number(spark):
    from eventide.functions.udfs import register_sql_table_function
    register_sql_table_function(spark)
    df = spark.createDataFrame([("well_5\n",), ("well_5",)], "id string")
    df.createOrReplaceTempView("ids")
    assert [r.num for r in spark.sql("SELECT s.num FROM ids, LATERAL split_id_sql(id) s").collect()] == [5]


def test_rebalance_and_routes(spark):
    from eventide.operators.relational import rebalance, routes
    df = spark.range(0, 5021, 1, 40)
    sizes = [len(p) for p in rebalance(df, 10).rdd.glom().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 5021
    split = routes(df, [("main", None), ("side", F.col("id") > 5000)])
    assert split._jdf.queryExecution().executedPlan().toString().count("Range") == 1
    assert {r.output: r["count"] for r in split.groupBy("output").count().collect()} == {"main": 5021, "side": 20}


def test_retention_counts_users_by_days_since_their_first(spark, workdir):
    from eventide.plans import shop

    day = 86400
    rows = [(1, 7, 0), (2, 7, day - 1), (3, 7, 2 * day), (4, 8, 5), (5, 9, 2 * day), (6, 9, day), (7, 9, day)]
    (spark.createDataFrame(rows, "seq long, user_id long, ts long").selectExpr(
        "seq", "user_id", "1L as item_id", "1 as category_id", "'pv' as behavior", "ts").write.parquet(f"{workdir}/user_behavior.parquet"))
    found = {(str(r["cohort_day"]), r["day_number"], r["users"]) for r in shop.retention_cohorts(spark, workdir).collect()}
    assert found == {("1970-01-01", 0, 2), ("1970-01-01", 2, 1), ("1970-01-02", 0, 1), ("1970-01-02", 1, 1)}
