"""Property tests: ordered operators agree with brute force on random logs, whatever the
piece sizes and the input partitioning."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.operators import patterns as P
from eventide.operators.joins import match_once

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Random logs: a few keys (one of them hot), repeated times, null values, arrival order = seq.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 40),
              st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=60)


@pytest.fixture(autouse=True)
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(ordered, "SEGMENT_TARGET_ROWS", 7)
    monkeypatch.setattr(ordered, "PREFIX_MIN_WIDTH", 5)
    monkeypatch.setattr(ordered, "PREFIX_TARGET_BUCKETS", 1 << 30)


def frame(spark, rows, parts):
    data = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, ts long, v int").repartition(parts), data


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_running_sum_and_max(spark, rows, parts):
    df, data = frame(spark, rows, parts)
    out = ordered.prefix_aggregate(df, ["k"], [("s", "sum", F.col("v")), ("m", "max", F.col("v"))])
    got = {r.seq: (r.s, r.m) for r in out.collect()}
    want, acc = {}, {}
    for seq, k, _, v in data:
        s, m, seen = acc.get(k, (0, None, False))
        if v is not None:
            s, m, seen = s + v, v if m is None else max(m, v), True
        acc[k] = (s, m, seen)
        want[seq] = (s if seen else None, m)
    assert got == want


def ordered_by_key(data):
    by = {}
    for row in sorted(data, key=lambda r: (r[2], r[0])):
        by.setdefault(row[1], []).append(row)
    return by


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_next_rows_and_next_match(spark, rows, parts):
    df, data = frame(spark, rows, parts)
    nxt = ordered.with_next(df, ["k"], ["v"], k=2)
    hit = ordered.with_next_where(df, ["k"], F.col("v") > 5, [], name="h")
    prev = ordered.with_prev_where(df, ["k"], F.col("v") > 5, [], name="p")
    got_n = {r.seq: (r.next1.seq if r.next1 else None, r.next2.seq if r.next2 else None) for r in nxt.collect()}
    got_h = {r.seq: (r.h.seq if r.h else None) for r in hit.collect()}
    got_p = {r.seq: (r.p.seq if r.p else None) for r in prev.collect()}
    want_n, want_h, want_p = {}, {}, {}
    for seqs in ordered_by_key(data).values():
        for i, row in enumerate(seqs):
            later = seqs[i + 1:]
            want_n[row[0]] = (later[0][0] if later else None, later[1][0] if len(later) > 1 else None)
            want_h[row[0]] = next((x[0] for x in later if x[3] is not None and x[3] > 5), None)
            want_p[row[0]] = next((x[0] for x in reversed(seqs[:i]) if x[3] is not None and x[3] > 5), None)
    assert (got_n, got_h, got_p) == (want_n, want_h, want_p)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_adjacent_runs(spark, rows, parts):
    df, data = frame(spark, rows, parts)
    runs = P.consecutive_runs(df, ["k"], F.coalesce(F.col("v") < 5, F.lit(False)), 2, 6)
    got = sorted((r.first_seq, r.last_seq) for r in runs.collect())
    want = []
    for seqs in ordered_by_key(data).values():
        ok = [x[3] is not None and x[3] < 5 for x in seqs]
        for i in range(len(seqs)):
            for j in range(i + 1, len(seqs)):
                if all(ok[i:j + 1]) and seqs[j][2] - seqs[i][2] < 6:
                    want.append((seqs[i][0], seqs[j][0]))
    assert got == sorted(want)


@SETTINGS
@given(orders=st.lists(st.tuples(st.sampled_from(["t1", "t2", "t1"]), st.integers(0, 10)), max_size=12),
       receipts=st.lists(st.tuples(st.sampled_from(["t1", "t2"]), st.integers(0, 10)), max_size=12),
       parts=st.integers(1, 4))
def test_match_once_against_the_pairing_rule(spark, orders, receipts, parts):
    left = [(i + 1, k, t) for i, (k, t) in enumerate(orders)]
    right = [(100 + i, k, t) for i, (k, t) in enumerate(receipts)]
    schema = "seq long, tx string, ts long"
    lf = spark.createDataFrame(left, schema).repartition(parts)
    rf = spark.createDataFrame(right, schema).repartition(parts)
    pairs, unpaired = match_once(lf, rf, ["tx"])
    got = sorted((r.left_seq, r.right_seq) for r in pairs.collect())
    events = sorted([(t, 0, s, k) for s, k, t in left] + [(t, 1, s, k) for s, k, t in right])
    waiting, want, used = {}, [], set()
    for t, side, s, k in events:
        other = waiting.get((k, 1 - side))
        if other is not None:
            want.append((s, other) if side == 0 else (other, s))
            used |= {s, other}
            del waiting[(k, 1 - side)]
        else:
            waiting[(k, side)] = s
    assert got == sorted(want)
    all_seqs = {s for s, _, _ in left} | {s for s, _, _ in right}
    assert sorted(r.seq for r in unpaired.collect()) == sorted(all_seqs - used)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5), gap=st.integers(1, 6))
def test_session_islands(spark, rows, parts, gap):
    from eventide.operators.windows import session_window
    df, data = frame(spark, rows, parts)
    out = session_window(df, ["k"], "ts", gap, [F.count(F.lit(1)).alias("n")], unit="ms")
    got = sorted((r.k, r.window_start, r.window_end, r.n) for r in out.collect())
    want = []
    for k, seqs in ordered_by_key(data).items():
        start, end, n = None, None, 0
        for _, _, t, _ in seqs:
            if start is not None and t <= end:
                end, n = max(end, t + gap), n + 1
            else:
                if start is not None:
                    want.append((k, start, end, n))
                start, end, n = t, t + gap, 1
        want.append((k, start, end, n))
    assert got == sorted(want)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5), with_stop=st.booleans())
def test_loops_within_a_bound(spark, rows, parts, with_stop):
    df, data = frame(spark, rows, parts)
    loop = F.coalesce(F.col("v") < 6, F.lit(False))
    stop = F.coalesce(F.col("v") == 9, F.lit(False)) if with_stop else None
    out = P.times_within(df, ["k"], loop, 2, 8, stop=stop)
    got = sorted(tuple(r.seqs) for r in out.collect())
    want = []
    for seqs in ordered_by_key(data).values():
        loops = [x for x in seqs if x[3] is not None and x[3] < 6]
        stops = [x for x in seqs if with_stop and x[3] == 9]
        for i in range(len(loops)):
            for j in range(i + 1, len(loops)):
                a, b = loops[i], loops[j]
                blocked = any((a[2], a[0]) < (s[2], s[0]) < (b[2], b[0]) for s in stops)
                if b[2] - a[2] < 8 and not blocked:
                    want.append(tuple(x[0] for x in loops[i:j + 1]))
    assert got == sorted(want)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5), span=st.integers(0, 9))
def test_top_three_and_range_sums(spark, rows, parts, span):
    from eventide.operators.topn import running_top_n
    from eventide.operators.windows import over_range
    df, data = frame(spark, rows, parts)
    top = {r.seq: list(r.top3) for r in running_top_n(df, ["k"], "v", 3, "top3").collect()}
    rng = {r.seq: r.sum_vc for r in over_range(df, "k", "ts", "v", span).collect()}
    want_top, want_rng, seen = {}, {}, {}
    for seq, k, _, v in data:
        if v is not None:
            seen.setdefault(k, []).append(v)
        want_top[seq] = sorted(seen.get(k, []), reverse=True)[:3]
    for seq, k, t, _ in data:
        vals = [v for _, k2, t2, v in data if k2 == k and t - span <= t2 <= t and v is not None]
        want_rng[seq] = sum(vals) if vals else None
    assert top == want_top
    assert rng == want_rng


@SETTINGS
@given(data_ts=st.lists(st.integers(0, 50), min_size=1, max_size=25),
       controls=st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["1", "2", "x", " 1", ""])), max_size=10),
       limit=st.sampled_from([0, 1000]), parts=st.integers(1, 4))
def test_routing_by_latest_control(spark, data_ts, controls, limit, parts):
    from eventide.operators.joins import asof_route
    data = [(i + 1, "s", t) for i, t in enumerate(data_ts)]
    ctl = [(100 + i, t, v) for i, (t, v) in enumerate(controls)]
    d = spark.createDataFrame(data, "seq long, id string, ts long").repartition(parts)
    c = spark.createDataFrame(ctl, "seq long, ts long, value string")
    out = asof_route(d, c, "value", {"1": "route_1", "2": "route_2"}, "default", broadcast_max_rows=limit)
    got = {r.seq: r.route for r in out.collect()}
    want = {}
    for seq, _, t in data:
        governing = max(((ct, cs, v) for cs, ct, v in ctl if ct <= t), default=None)
        value = governing[2] if governing else None
        want[seq] = {"1": "route_1", "2": "route_2"}.get(value, "default")
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 9))),
                     min_size=1, max_size=40), parts=st.integers(1, 4))
def test_allowed_lateness_replay(spark, rows, parts):
    from eventide.operators.lateness import classify_lateness, late_window_results
    size, delay, lateness = 10, 3, 5
    data = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, ts long, vc int").repartition(parts)
    out = late_window_results(classify_lateness(df, "ts", size, delay, lateness), ["id"], "vc")
    got = sorted((r.kind, r.id, r.window_start, r.version if r.version is not None else -1, r.seq or 0,
                  r.readings or 0, r.sum_vc) for r in out.collect())
    # brute force: replay arrivals, classify against the largest earlier time, build versions
    m, cls = None, {}
    for seq, k, t, v in data:
        end = t - t % size + size
        cls[seq] = "on" if m is None or m < end + delay else ("late" if m < end + delay + lateness else "drop")
        m = t if m is None else max(m, t)
    want, groups = [], {}
    for seq, k, t, v in data:
        groups.setdefault((k, t - t % size), []).append((seq, v, cls[seq]))
    for (k, ws), members in groups.items():
        on = [v for _, v, c in members if c == "on"]
        n, vals = len(on), [v for v in on if v is not None]
        version = 0
        if on:
            want.append(("result", k, ws, 0, 0, n, sum(vals) if vals else None))
            version = 1
        for seq, v, c in sorted(members):
            if c == "late":
                n += 1
                vals = vals + ([v] if v is not None else [])
                want.append(("result", k, ws, version, seq, n, sum(vals) if vals else None))
                version += 1
            elif c == "drop":
                want.append(("dropped", k, ws, -1, seq, 0, None))
    assert got == sorted(want)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5), n=st.integers(2, 4), slide=st.integers(1, 3))
def test_distinct_so_far_and_count_windows(spark, rows, parts, n, slide):
    from eventide.operators.running import running_distinct_count
    from eventide.operators.windows import count_window, sliding_count_window
    df, data = frame(spark, rows, parts)
    distinct = {r.seq: r.visitors for r in running_distinct_count(df.withColumnRenamed("k", "user"), "user").collect()}
    seen, want_d = set(), {}
    for seq, k, _, _ in data:
        seen.add(k)
        want_d[seq] = len(seen)
    assert distinct == want_d
    cw = sorted((r.k, r.window_no, r.s) for r in count_window(df, ["k"], n, [F.sum("v").alias("s")]).collect())
    scw = sorted((r.k, r.row_no, r.sum_vc) for r in sliding_count_window(df, ["k"], "v", n, slide).collect())
    by = {}
    for seq, k, _, v in data:
        by.setdefault(k, []).append(v)
    want_cw, want_scw = [], []
    for k, vs in by.items():
        for w in range(len(vs) // n):
            chunk = [v for v in vs[w * n:(w + 1) * n] if v is not None]
            want_cw.append((k, w + 1, sum(chunk) if chunk else None))
        for r in range(slide, len(vs) + 1, slide):
            chunk = [v for v in vs[max(0, r - n):r] if v is not None]
            want_scw.append((k, r, sum(chunk) if chunk else None))
    assert cw == sorted(want_cw, key=lambda x: (x[0], x[1]))
    assert scw == sorted(want_scw, key=lambda x: (x[0], x[1]))
