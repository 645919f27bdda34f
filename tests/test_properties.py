"""Operators against plain Python models on random inputs with ties, copies, nulls and disorder."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.operators.asof import asof_join
from changeflow.operators.intervals import interval_join
from changeflow.operators.running import previous_value, running_aggregate
from changeflow.operators.sessions import assign_sessions, sessions
from changeflow.operators.sketch import SketchShape, build_sketch, estimate, running_estimates

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# PROPERTY_EXAMPLES raises the number of random cases for a longer run.
SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")), deadline=None,
                    suppress_health_check=list(HealthCheck))
KEYS = st.sampled_from(["a", "b", "c", None])
# Times in seconds; a small range forces ties and crossings of hour buckets.
SECS = st.integers(min_value=0, max_value=3 * 3600)


def ts(sec):
    return T0 + dt.timedelta(seconds=sec)


def _utc(v):
    return v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v


events_st = st.lists(st.tuples(KEYS, SECS), max_size=25)
versions_st = st.lists(st.tuples(KEYS, SECS, st.sampled_from(["x", "y", None]), st.booleans()), max_size=12)


@SETTINGS
@given(events=events_st, versions=versions_st, forward=st.booleans(), bucket=st.sampled_from([60, 600, 36000]))
def test_asof_join_matches_model(spark, events, versions, forward, bucket):
    ev = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(events)],
                               "k string, ts timestamp, offset long")
    tb = spark.createDataFrame([(k, ts(s), 100 + i, v, d) for i, (k, s, v, d) in enumerate(versions)],
                               "k string, ts timestamp, offset long, v string, deleted boolean")
    out = asof_join(ev, tb, ["k"], ["v"], how="left", found="hit", forward=forward, bucket_seconds=bucket)
    got = sorted((r["offset"], r["v"], r["hit"]) for r in out.collect())

    want = []
    for i, (k, s) in enumerate(events):
        cands = [(vs, 100 + j, v, d) for j, (vk, vs, v, d) in enumerate(versions) if k is not None and vk == k]
        if forward:
            after = [c for c in cands if c[0] > s]
            pick = min(after, key=lambda c: (c[0], c[1])) if after else None
        else:
            before = [c for c in cands if c[0] <= s]
            pick = max(before, key=lambda c: (c[0], c[1])) if before else None
        live = pick is not None and not pick[3]
        want.append((i, pick[2] if live else None, live))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, SECS, st.integers(-5, 5)), max_size=30),
       agg=st.sampled_from(["sum", "max", "count"]))
def test_running_aggregate_matches_model(spark, rows, agg):
    # Copies share an offset: every third row repeats the previous one.
    data = []
    for i, (k, s, v) in enumerate(rows):
        data.append((k, ts(s), i, v))
        if i % 3 == 2:
            data.append((k, ts(s), i, v))
    df = spark.createDataFrame(data, "k string, ts timestamp, offset long, v long")
    out = running_aggregate(df, ["k"], ["ts", "offset"], "v", "r", agg=agg)
    got = sorted(set((r["offset"], r["r"]) for r in out.collect()))

    want = set()
    for k, t, o, v in data:
        peers = [x for x in data if x[0] == k and (x[1], x[2]) <= (t, o)]
        vals = [x[3] for x in peers]
        want.add((o, {"sum": sum(vals), "max": max(vals), "count": len(vals)}[agg]))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, SECS), max_size=30))
def test_previous_value_matches_model(spark, rows):
    df = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(rows)], "k string, ts timestamp, offset long")
    out = previous_value(df, ["k"], ["ts", "offset"], "offset", "prev")
    got = sorted((r["offset"], r["prev"]) for r in out.collect())
    want = []
    for i, (k, s) in enumerate(rows):
        before = [(s2, j) for j, (k2, s2) in enumerate(rows) if k2 == k and (s2, j) < (s, i)]
        want.append((i, max(before)[1] if before else None))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6 * 3600)), max_size=30),
       gap=st.sampled_from([60, 600, 1800]))
def test_sessions_match_model(spark, rows, gap):
    df = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(rows)], "k string, ts timestamp, offset long")
    sess = sessions(df, ["k"], gap)
    got = sorted((r["k"], _utc(r["session_start"]), _utc(r["session_end"]), r["events"]) for r in sess.collect())
    want = []
    by_key = defaultdict(list)
    for k, s in rows:
        by_key[k].append(s)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                want.append((k, ts(start), ts(prev), n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((k, ts(start), ts(prev), n))
    assert got == sorted(want)
    placed = assign_sessions(df, sess, ["k"]).collect()
    for r in placed:
        assert _utc(r["session_start"]) <= _utc(r["ts"]) <= _utc(r["session_end"])


@SETTINGS
@given(left=st.lists(st.tuples(KEYS, SECS), max_size=15), right=st.lists(st.tuples(KEYS, SECS), max_size=15),
       d=st.sampled_from([0, 5, 60]))
def test_interval_join_matches_model(spark, left, right, d):
    lf = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(left)], "k string, lt timestamp, li long")
    rf = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(right)], "k string, rt timestamp, ri long")
    got = Counter((r["li"], r["ri"]) for r in interval_join(lf, rf, ["k"], "lt", "rt", d).collect())
    want = Counter((i, j) for i, (k, s) in enumerate(left) for j, (k2, s2) in enumerate(right)
                   if k is not None and k == k2 and abs(s - s2) <= d)
    assert got == want


def test_sketch_never_underestimates_and_respects_bound(spark):
    items = [f"w{i % 37}" for i in range(2000)] + ["hot"] * 700
    df = spark.createDataFrame([(x,) for x in items], "item string")
    shape = SketchShape(eps=0.01, delta=1e-3)
    est = dict((r["item"], r["estimate"]) for r in estimate(df, "item", build_sketch(df, "item", shape), shape).collect())
    exact = Counter(items)
    assert set(est) == set(exact)
    for item, n in exact.items():
        assert n <= est[item] <= n + math.ceil(0.01 * len(items))


@pytest.mark.parametrize("block", [8, 1 << 16])
def test_running_estimates_bound(spark, block):
    seq = [("a", i) for i in range(30)] + [("b", 30 + i) for i in range(5)] + [("a", 40)]
    df = spark.createDataFrame([(w, ts(s), i) for i, (w, s) in enumerate(seq)], "word string, ts timestamp, offset long")
    out = running_estimates(df, "word", ["ts", "offset"], SketchShape(0.05, 1e-3), block=block).collect()
    assert len(out) == len(seq)
    seen = Counter()
    by_offset = {r["offset"]: r["estimate"] for r in out}
    for i, (w, _) in enumerate(seq):
        seen[w] += 1
        assert seen[w] <= by_offset[i] <= seen[w] + math.ceil(0.05 * (i + 1))


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40)), max_size=12),
       versions=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.booleans()), max_size=8))
def test_wait_join_matches_model(spark, events, versions):
    from changeflow.operators.joins import wait_join

    ev = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(events)], "k string, ts timestamp, offset long")
    tb = spark.createDataFrame([(k, ts(s), 100 + i, f"v{i}", d) for i, (k, s, d) in enumerate(versions)],
                               "k string, ts timestamp, offset long, v string, deleted boolean")
    got = sorted((r["offset"], r["v"]) for r in wait_join(ev, tb, "k", ["v"], 5).collect())
    want = []
    for i, (k, s) in enumerate(events):
        vs = [(vs_, 100 + j, f"v{j}", d) for j, (vk, vs_, d) in enumerate(versions) if vk == k]
        before = [v for v in vs if v[0] <= s]
        now = max(before, key=lambda v: (v[0], v[1])) if before else None
        if now is not None and not now[3]:
            want.append((i, now[2]))
            continue
        # The next row after the event, ordered (ts, side, offset) with table rows first on ties.
        nxt_table = [(v[0], 0, v[1], v) for v in vs if v[0] > s and not v[3]]
        nxt_event = [(s2, 1, j, None) for j, (k2, s2) in enumerate(events) if k2 == k and (s2, j) > (s, i)]
        nxt = min(nxt_table + nxt_event, key=lambda x: x[:3]) if nxt_table + nxt_event else None
        ok = nxt is not None and nxt[1] == 0 and nxt[0] <= s + 5
        want.append((i, nxt[3][2] if ok else None))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 7200),
                               st.sampled_from(["x", "y", None]), st.booleans()), max_size=15))
def test_regroup_count_changes_matches_model(spark, rows):
    from changeflow.operators.changelog import regroup_count_changes

    df = spark.createDataFrame([(i, ts(s), u, g, d) for i, (u, s, g, d) in enumerate(rows)],
                               "offset long, ts timestamp, user string, g string, deleted boolean")
    got = sorted((r["offset"], r["_side"], r["g"], r["users"]) for r in
                 regroup_count_changes(df, "user", "g", out="users").collect())
    want, current, counts = [], {}, Counter()
    for s, i, u, g, d in sorted((s, i, u, g, d) for i, (u, s, g, d) in enumerate(rows)):
        new = None if d else g
        old = current.get(u)
        current[u] = new
        if old == new:
            continue
        if old is not None:
            counts[old] -= 1
            want.append((i, 0, old, counts[old]))
        if new is not None:
            counts[new] += 1
            want.append((i, 1, new, counts[new]))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 3600)), max_size=20))
def test_dedup_matches_model(spark, tables, rows):
    from changeflow.plans import pageviews

    views = [(i, ts(s), vid, "u", "/p", "eng", None) for i, (vid, s) in enumerate(rows)]
    folder = tables(page_views=views)
    got = sorted(r["offset"] for r in pageviews.dedup_page_views(spark, folder, duration_seconds=600).collect())
    want, last = [], {}
    for s, i, vid in sorted((s, i, vid) for i, (vid, s) in enumerate(rows)):
        if vid is None or vid not in last or s - last[vid] > 300:
            want.append(i)
        if vid is not None:
            last[vid] = s
    assert got == sorted(want)


@SETTINGS
@given(left=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 30), st.sampled_from(["r", "s"]),
                               st.booleans()), max_size=8),
       right=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 30)), max_size=8))
def test_table_join_changes_matches_model(spark, left, right):
    from changeflow.operators.joins import table_join_changes

    lf = spark.createDataFrame([(k, ts(s), i, d, v) for i, (k, s, v, d) in enumerate(left)],
                               "k string, ts timestamp, offset long, deleted boolean, region string")
    rf = spark.createDataFrame([(k, ts(s), 100 + i, False, s) for i, (k, s) in enumerate(right)],
                               "k string, ts timestamp, offset long, deleted boolean, seen long")
    got = sorted((r["k"], r["side"], r["offset"], r["region"], r["seen"], r["deleted"])
                 for r in table_join_changes(lf, rf, ["k"], ["region"], ["seen"]).collect())
    changes = sorted([(s, 0, i, k, v, d) for i, (k, s, v, d) in enumerate(left)]
                     + [(s, 1, 100 + i, k, s, False) for i, (k, s) in enumerate(right)])
    lstate, rstate, live, want = {}, {}, {}, []
    for s, side, off, k, val, d in changes:
        if side == 0:
            lstate[k] = None if d else val
        else:
            rstate[k] = val
        now = lstate.get(k) is not None and rstate.get(k) is not None
        if now:
            want.append((k, side, off, lstate[k], rstate[k], False))
        elif live.get(k):
            want.append((k, side, off, None, None, True))
        live[k] = now
    assert got == sorted(want)


@SETTINGS
@given(left=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)), max_size=10),
       right=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)), max_size=10))
def test_outer_interval_join_changes_matches_model(spark, left, right):
    from changeflow.operators.joins import interval_outer_join_changes

    lf = spark.createDataFrame([(k, ts(s), i) for i, (k, s) in enumerate(left)], "k string, lt timestamp, li long")
    rf = spark.createDataFrame([(k, ts(s), 100 + i) for i, (k, s) in enumerate(right)], "k string, rt timestamp, ri long")
    out = interval_outer_join_changes(lf, rf, ["k"], "lt", "rt", 5, "li", "ri").collect()
    got = Counter((r["kind"], r["li"], r["ri"]) for r in out)
    # Arrival order: by time, the left side first at equal times.
    arrivals = sorted([(s, 0, i, k) for i, (k, s) in enumerate(left)] + [(s, 1, 100 + j, k) for j, (k, s) in enumerate(right)])
    seen, want = [], Counter()
    for s, side, rid, k in arrivals:
        partners = [(s2, side2, rid2) for s2, side2, rid2, k2 in seen if k2 == k and side2 != side and abs(s2 - s) <= 5]
        if partners:
            for _, _, p in partners:
                want[("pair", rid, p) if side == 0 else ("pair", p, rid)] += 1
        else:
            want[("left_only", rid, None) if side == 0 else ("right_only", None, rid)] += 1
        seen.append((s, side, rid, k))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 7200),
                               st.sampled_from(["s1", "s2"]), st.integers(-3, 9)), max_size=15))
def test_regroup_sum_changes_matches_model(spark, rows):
    from changeflow.operators.changelog import regroup_sum_changes

    df = spark.createDataFrame([(i, ts(s), k, g, v, False) for i, (k, s, g, v) in enumerate(rows)],
                               "offset long, ts timestamp, k string, g string, v long, deleted boolean")
    got = sorted((r["offset"], r["_side"], r["g"], r["total"]) for r in
                 regroup_sum_changes(df, "k", "g", "v", emit_unchanged=True).collect())
    want, current, totals = [], {}, Counter()
    for s, i, k, g, v in sorted((s, i, k, g, v) for i, (k, s, g, v) in enumerate(rows)):
        old = current.get(k)
        if old is not None:
            totals[old[0]] -= old[1]
            want.append((i, 0, old[0], totals[old[0]]))
        totals[g] += v
        want.append((i, 1, g, totals[g]))
        current[k] = (g, v)
    assert got == sorted(want)
