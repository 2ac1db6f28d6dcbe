"""Operators against brute-force versions on randomly generated rows, including nulls,
ties, repeated rows and keys that span several days."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from wayfarer.operators import places, upkeep
from wayfarer.operators.snapshots import asof_join, nearest_minute_join
from wayfarer.streaming import tracking
from wayfarer.tables import SCHEMAS

UTC = timezone.utc
T0 = datetime(2025, 3, 1, tzinfo=UTC)


def _snapshots(seed, n_left=60, n_right=400):
    rnd = random.Random(seed)
    keys = ["a", "b", "c", None]
    left = [(f"l{i}", rnd.choice(keys), T0 + timedelta(seconds=rnd.randrange(0, 5 * 86400))) for i in range(n_left)]
    right = []
    for i in range(n_right):
        t = T0 + timedelta(seconds=rnd.randrange(0, 5 * 86400))
        right.append((rnd.choice(keys), t, i))
    # Right rows exactly at some left times, to exercise inclusive and strict ends.
    for lid, k, t in left[:10]:
        right.append((k, t, 1000 + int(lid[1:])))
    return left, right


def test_asof_matches_brute_force(spark):
    left, right = _snapshots(1)
    L = spark.createDataFrame(left, "lid string, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, t timestamp, v int")
    j = asof_join(L, R, ["k"], "lid", F.unix_micros("t"), F.unix_micros("t"), ["t", "v"], right_order=[F.col("v")])
    got = {r["lid"]: (r["_r"]["v"] if r["_r"] else None) for r in j.collect()}
    for lid, k, t in left:
        cands = [(rt, v) for rk, rt, v in right if k is not None and rk == k and rt <= t]
        want = max(cands)[1] if cands else None
        assert got[lid] == want, lid


def test_forward_asof_matches_brute_force(spark):
    left, right = _snapshots(2)
    L = spark.createDataFrame(left, "lid string, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, t timestamp, v int")
    j = asof_join(L, R, ["k"], "lid", F.unix_micros("t"), F.unix_micros("t"), ["t", "v"], direction="forward")
    got = {r["lid"]: (r["_r"]["t"] if r["_r"] else None) for r in j.collect()}
    for lid, k, t in left:
        cands = [rt for rk, rt, v in right if k is not None and rk == k and rt > t]
        want = min(cands).replace(tzinfo=None) if cands else None
        assert got[lid] == want, lid


def test_nearest_minute_matches_brute_force(spark):
    left, right = _snapshots(3)
    L = spark.createDataFrame(left, "lid string, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, ft timestamp, v int")
    j = nearest_minute_join(L, R, ["k"], "lid", "t", "ft", ["ft", "v"])
    got = {r["lid"]: (r["_r"]["ft"], r["minutes_apart"]) if r["_r"] else None for r in j.collect()}
    for lid, k, t in left:
        cands = [(abs(int(rt.timestamp() // 60) - int(t.timestamp() // 60)), rt) for rk, rt, v in right
                 if k is not None and rk == k]
        if not cands:
            assert got[lid] is None
            continue
        d, rt = min(cands)
        assert got[lid] == (rt.replace(tzinfo=None), d), lid


def test_nearest_minute_sorts_snapshots_once(spark):
    left, right = _snapshots(4)
    L = spark.createDataFrame(left, "lid string, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, ft timestamp, v int")
    plan = nearest_minute_join(L, R, ["k"], "lid", "t", "ft", ["ft", "v"])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_asof_reads_a_day_of_snapshots_once_per_row_and_not_again_for_its_ends(spark):
    left, right = _snapshots(5)
    L = spark.createDataFrame(left, "lid string, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, t timestamp, v int")
    for direction in ("backward", "forward", "both"):
        j = asof_join(L, R, ["k"], "lid", F.unix_micros("t"), F.unix_micros("t"), ["v"], direction=direction)
        plan = j._jdf.queryExecution().executedPlan().toString()
        assert "specifiedwindowframe" in plan and "unboundedpreceding$(), unboundedfollowing$()" not in plan


def test_nearest_stops_match_exhaustive_search(spark):
    rnd = np.random.default_rng(7)
    # Made-up stops: a dense cluster plus a sparse spread, with duplicated positions to force ties.
    lat = np.concatenate([1.30 + rnd.random(300) * 0.02, 1.15 + rnd.random(60) * 0.32])
    lng = np.concatenate([103.80 + rnd.random(300) * 0.02, 103.6 + rnd.random(60) * 0.5])
    lat[5], lng[5] = lat[4], lng[4]
    stops = [(f"{i:05d}", float(a), float(b), int(i)) for i, (a, b) in enumerate(zip(lat, lng))]
    pts = [(1, 1.31, 103.81), (2, 1.16, 103.61), (3, 1.45, 104.05), (4, float(lat[4]), float(lng[4]))]
    S = spark.createDataFrame(stops, "bus_stop_code string, s_lat double, s_lng double, catalog_pos long")
    P = spark.createDataFrame(pts, "user_id long, p_lat double, p_lng double")
    got = {(r["user_id"], r["rank"]): r["bus_stop_code"] for r in places.nearest_stops(P, S, 5).collect()}
    for uid, plat, plng in pts:
        p1, l1 = np.radians(plat), np.radians(plng)
        a = np.sin((np.radians(lat) - p1) / 2) ** 2 + np.cos(p1) * np.cos(np.radians(lat)) * np.sin((np.radians(lng) - l1) / 2) ** 2
        d = 2 * 6371000.0 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))
        order = np.lexsort((np.arange(len(d)), np.round(d, 3)))[:5]
        assert [got[(uid, r + 1)] for r in range(5)] == [f"{i:05d}" for i in order], uid


def test_upsert_is_idempotent_and_keeps_newest_landing(spark):
    cur = spark.createDataFrame([("k1", 1, None), ("k1", 1, None), ("k2", 2, None)], "k string, v int, landed_at timestamp")
    upd = spark.createDataFrame([("k1", 10, T0), ("k1", 11, T0 + timedelta(hours=1)), ("k3", 3, T0)],
                                "k string, v int, landed_at timestamp")
    base = cur.select("k", "v")
    once = upkeep.upsert(base, upd, ["k"], [F.col("landed_at")])
    twice = upkeep.upsert(once, upd, ["k"], [F.col("landed_at")])
    a = sorted(tuple(r) for r in once.collect())
    assert a == [("k1", 11), ("k2", 2), ("k3", 3)]
    assert sorted(tuple(r) for r in twice.collect()) == a


def test_results_do_not_depend_on_partitioning(spark):
    left, right = _snapshots(4)
    L = spark.createDataFrame(left, "lid string, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, t timestamp, v int")
    a = asof_join(L, R, ["k"], "lid", F.unix_micros("t"), F.unix_micros("t"), ["v"])
    b = asof_join(L.repartition(7), R.repartition(3, "v"), ["k"], "lid", F.unix_micros("t"), F.unix_micros("t"), ["v"])
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def _ticks(seed, users=3, n=300):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        t = T0
        ev = None
        for i in range(n):
            t = t + timedelta(seconds=rnd.choice([60, 60, 61, 3600 * 20]))
            r = rnd.random()
            if r < 0.08:
                ev = None
            elif r < 0.16:
                ev = (f"{u}:E{rnd.randrange(3)}", 1.3 + rnd.randrange(2) / 1000, 103.8)
            rows.append((u, t, *(ev if ev else (None, None, None)), None, None, None))
    # Exact repeats and out-of-order rows.
    rows += rows[:20]
    rnd.shuffle(rows)
    return rows


def _brute_sequence(rows):
    seen, per_user = set(), {}
    for r in rows:
        if (r[0], r[1]) in seen:
            continue
        seen.add((r[0], r[1]))
        per_user.setdefault(r[0], []).append(r)
    return {u: sorted(v, key=lambda x: x[1]) for u, v in per_user.items()}


def test_event_changes_and_confirmations_match_brute_force(spark):
    rows = _ticks(5)
    obs = spark.createDataFrame(rows, SCHEMAS["observations"])
    changes = {(r["user_id"], r["observed_at"]): r["change"] for r in tracking.event_changes(obs).collect()}
    confirms = {(r["user_id"], r["confirmed_at"]) for r in tracking.stable_events(obs).collect()}
    want_changes, want_confirms = {}, set()
    for u, ticks in _brute_sequence(rows).items():
        prev, run = None, 0
        for t in ticks:
            key = (t[2], round(t[3], 4), round(t[4], 4)) if t[2] is not None else None
            ts = t[1].replace(tzinfo=None)
            if key and not prev:
                want_changes[(u, ts)] = "appeared"
            elif prev and not key:
                want_changes[(u, ts)] = "disappeared"
            elif key and prev and key != prev:
                want_changes[(u, ts)] = "changed"
            run = (run + 1 if key == prev else 1) if key else 0
            if key and run == 6:
                want_confirms.add((u, ts))
            prev = key
    assert changes == want_changes
    assert confirms == want_confirms


def test_partitioned_upsert_rewrites_only_touched_days(spark):
    import tempfile

    from wayfarer.sources.warehouse import Warehouse

    d1, d2 = T0, T0 + timedelta(days=1)
    seed = spark.createDataFrame([("k1", 1, d1), ("k2", 2, d2)], "k string, v int, t timestamp").withColumn("date", F.to_date("t"))
    upd = spark.createDataFrame([("k2", 20, d2, d2), ("k3", 3, d2, d2)], "k string, v int, t timestamp, landed_at timestamp")
    upd = upd.withColumn("date", F.to_date("t"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wayfarer-part-test-"))
    out = wh.upsert_partitioned("tbl", upd, ["k", "t"], [F.col("landed_at")], ["k", "v", "t"], seed=seed)
    got = sorted((r["k"], r["v"]) for r in out.collect())
    assert got == [("k1", 1), ("k2", 20), ("k3", 3)]
    again = wh.upsert_partitioned("tbl", upd, ["k", "t"], [F.col("landed_at")], ["k", "v", "t"])
    assert sorted((r["k"], r["v"]) for r in again.collect()) == got


def test_nearest_stops_are_found_across_the_rows_of_a_cell(spark, monkeypatch):
    monkeypatch.setattr(places, "STOPS_PER_ROW_BITS", 1)
    # Made-up stops on a line, one every 11 metres or so, two to a row.
    stops = spark.createDataFrame([(f"{i:02d}", 1.3 + i / 10_000, 103.8, i) for i in range(20)],
                                  "bus_stop_code string, s_lat double, s_lng double, catalog_pos long")
    points = spark.createDataFrame([(1, 1.30101, 103.8)], "user_id long, p_lat double, p_lng double")
    found = places.nearest_stops(points, stops, 5).orderBy("rank").collect()
    assert [r["bus_stop_code"] for r in found] == ["10", "11", "09", "12", "08"]


def test_points_are_spread_over_tasks_however_few_bytes_they_take(spark):
    # Made-up stops and points.
    stops = spark.createDataFrame([("1", 1.3, 103.8, 1)], "bus_stop_code string, s_lat double, s_lng double, catalog_pos long")
    points = spark.createDataFrame([(i, 1.3 + i / 1000, 103.8) for i in range(9)], "user_id long, p_lat double, p_lng double")
    found = places.nearest_stops(points, stops, 5)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 9
