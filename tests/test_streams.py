"""Streaming forms equal their batch forms across micro-batches and a restart."""

import json
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators import upkeep
from wayfarer.sources import feeds
from wayfarer.streaming import feeds as sfeeds
from wayfarer.streaming import tracking
from wayfarer.tables import SCHEMAS

UTC = timezone.utc
T0 = datetime(2025, 3, 29, 0, 0, tzinfo=UTC)


def _alert_payloads(spark):
    rows = []
    for i in range(12):
        fetched = T0 + timedelta(minutes=5 * (i // 2))
        msgs = [{"Message": f"m{i} heavy delay", "CreatedDate": "2025-03-29 08:00:00", "AffectedLines": "NS"},
                {"Message": f"m{i} slow", "CreatedDate": "2025-03-29 08:00:00", "AffectedLines": "EW"}]
        body = json.dumps({"value": {"Status": 2, "Message": msgs}})
        # Made-up landing times: every second poll lands hours late, and one is redelivered.
        landed = fetched + (timedelta(hours=3) if i % 2 else timedelta(seconds=5))
        rows.append(("train_alerts", 1, None, None, fetched, landed, 200, body))
    rows.append(rows[0])
    rows.append(("train_alerts", 1, None, None, T0, T0, 200, '{"value": {"Status": 1'))
    return spark.createDataFrame(rows, SCHEMAS["payloads"])


def test_alert_stream_equals_batch_after_restart(spark):
    p = _alert_payloads(spark)
    base = spark.createDataFrame([], SCHEMAS["train_alerts"])
    batch = upkeep.upsert(base, feeds.load_train_alerts(p), ["alert_id"],
                          [F.col("pos"), F.col("fetched_at"), F.col("landed_at")])
    d = tempfile.mkdtemp(prefix="wayfarer-stream-test-")
    landing, log, ckpt = f"{d}/landing", f"{d}/log", f"{d}/ckpt"
    waves = sfeeds.landing_waves(p, 4)
    parse = lambda df: feeds.load_train_alerts(df)
    for w in waves[:2]:
        sfeeds.land(w, landing)
    first = sfeeds.stream_feed(spark, landing, log, ckpt, parse)
    for w in waves[2:]:
        sfeeds.land(w, landing)
    second = sfeeds.stream_feed(spark, landing, log, ckpt, parse)
    third = sfeeds.stream_feed(spark, landing, log, ckpt, parse)
    assert first >= 1 and second >= 1 and third == 0
    schema = T.StructType(SCHEMAS["train_alerts"].fields + [T.StructField("landed_at", T.TimestampType()),
                                                            T.StructField("pos", T.IntegerType())])
    streamed = sfeeds.current_table(spark, base, log, ["alert_id"], [F.col("pos"), F.col("fetched_at"), F.col("landed_at")],
                                    schema)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert streamed.count() == streamed.select("alert_id").distinct().count()


def test_trip_phase_machine_walkthrough():
    s = tracking.TripState()
    key = "e|1.3000|103.8000"
    leave, start, arrive = 10_000.0, 12_000.0, 11_400.0
    phases, refresh = [], []
    t = 0.0
    for _ in range(6):
        s, r = tracking.step(s, t, key, leave, start, arrive)
        phases.append(s.phase)
        refresh.append(r)
        t += 60
    assert phases[:5] == ["EVENT_DETECTED_BURST"] * 5 and phases[5] == "WATCHING" and refresh[5]
    s, _ = tracking.step(s, leave - 600, key, leave, start, arrive)
    assert s.phase == "LEAVE_WINDOW"
    s, r = tracking.step(s, leave - 540, key, leave, start, arrive)
    assert r and s.phase == "LEAVE_WINDOW"
    s, r = tracking.step(s, leave - 500, key, leave, start, arrive)
    assert not r
    s, _ = tracking.step(s, leave, key, leave, start, arrive)
    assert s.phase == "IN_TRANSIT"
    s, r = tracking.step(s, leave + 60, key, leave, start, arrive)
    assert r and s.phase == "IN_TRANSIT"
    s, _ = tracking.step(s, arrive, key, leave, start, arrive)
    assert s.phase == "ARRIVAL_VERIFY"
    for i in range(5):
        s, _ = tracking.step(s, arrive + 60 * (i + 1), None, None, None, None)
    assert s.phase == "POST_ARRIVAL_COOLDOWN"
    s, _ = tracking.step(s, arrive + 400, None, None, None, None)
    assert s.phase == "POST_ARRIVAL_COOLDOWN"
    s, _ = tracking.step(s, arrive + 300 + 600, None, None, None, None)
    assert s.phase == "NO_EVENT"


def test_burst_resets_on_other_key_and_empty():
    s = tracking.TripState()
    s, _ = tracking.step(s, 0, "a", None, None, None)
    s, _ = tracking.step(s, 60, "a", None, None, None)
    s, r = tracking.step(s, 120, "b", None, None, None)
    assert s.phase == "EVENT_DETECTED_BURST" and s.candidate == "b" and s.count == 0 and r
    s, _ = tracking.step(s, 180, None, None, None, None)
    assert s.phase == "NO_EVENT"


def test_trip_phase_stream_equals_batch(spark):
    rows = []
    for u in range(3):
        start = T0 + timedelta(hours=2 + u)
        for i in range(150):
            t = T0 + timedelta(minutes=i)
            ev = (f"{u}:E", 1.3, 103.8) if 10 <= i < 140 else (None, None, None)
            rows.append((u, t, *ev, start - timedelta(minutes=40), start, start - timedelta(minutes=10)))
    obs = spark.createDataFrame(rows, SCHEMAS["observations"])
    batch = sorted(tuple(r) for r in tracking.trip_phases(obs).collect())
    d = tempfile.mkdtemp(prefix="wayfarer-trip-test-")
    for k in range(3):
        minute = F.minute("observed_at") + F.hour("observed_at") * 60
        obs.filter(F.floor(minute / 50) == k).write.mode("append").parquet(f"{d}/in")
    src = spark.readStream.schema(SCHEMAS["observations"]).option("maxFilesPerTrigger", 4).parquet(f"{d}/in")
    q = (tracking.trip_phases_stream(src).writeStream.format("parquet").option("path", f"{d}/out")
         .option("checkpointLocation", f"{d}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.schema(tracking.PHASE_SCHEMA).parquet(f"{d}/out").collect())
    assert streamed == batch
    phases = {r[3] for r in batch}
    assert {"EVENT_DETECTED_BURST", "WATCHING", "LEAVE_WINDOW", "IN_TRANSIT", "ARRIVAL_VERIFY"} <= phases


def test_trip_phase_job_replays_weekly_and_equals_batch(spark, sf001):
    from wayfarer.plans import jobs
    from wayfarer.tables import Tables

    job = sorted(map(tuple, jobs.trip_phases(spark, sf001).collect()))
    batch = sorted(map(tuple, tracking.trip_phases(Tables(spark, sf001).observations).collect()))
    assert job == batch


def test_trip_phases_keep_every_tick_when_record_batches_are_small(spark, sf001):
    from wayfarer.plans import jobs
    from wayfarer.tables import Tables

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "300")
    try:
        rows = jobs.trip_phases(spark, sf001).select("user_id", "observed_at")
    finally:
        spark.conf.set(setting, before)
    ticks = Tables(spark, sf001).observations.select("user_id", "observed_at").distinct()
    assert rows.count() == ticks.count() and rows.exceptAll(ticks).isEmpty()


def test_changes_and_confirmations_take_late_ticks_in_order_across_a_restart(spark):
    """Made-up ticks of one user per minute, landed up to eight minutes late, some of them twice."""
    import random

    deal, rows = random.Random(2), []
    for user in range(4):
        for minute in range(120):
            stay = minute // deal.choice((7, 7, 9))
            place = (f"e{stay % 3}", 1.3 + stay % 2 / 100, 103.8) if stay % 4 else (None, None, None)
            rows.append((user, T0 + timedelta(minutes=minute, microseconds=user), *place, None, None, None))
    obs = spark.createDataFrame(rows, SCHEMAS["observations"])
    arriving = sorted(rows + rows[::9], key=lambda r: r[1] + timedelta(minutes=deal.uniform(0, 8)))
    arriving.append((None, T0 + timedelta(days=1), *[None] * 6))
    for follow, batch in ((tracking.event_changes_stream, tracking.event_changes), (tracking.stable_events_stream, tracking.stable_events)):
        d = tempfile.mkdtemp(prefix="wayfarer-follow-test-")
        for part in range(0, len(arriving), 90):
            spark.createDataFrame(arriving[part : part + 90], SCHEMAS["observations"]).coalesce(1).write.mode("append").parquet(f"{d}/in")
            if part % 180 == 0 and part + 90 < len(arriving):
                continue
            made = follow(spark.readStream.schema(SCHEMAS["observations"]).option("maxFilesPerTrigger", 1).parquet(f"{d}/in"))
            made.writeStream.format("parquet").option("path", f"{d}/out").option("checkpointLocation", f"{d}/checkpoint").trigger(
                availableNow=True).start().awaitTermination()
        want = sorted(map(str, batch(obs).collect()))
        assert len(want) > 5 and sorted(map(str, spark.read.schema(made.schema).parquet(f"{d}/out").collect())) == want


def test_a_history_without_ticks_gives_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMAS["observations"])
    assert tracking.replay(none, str(tmp_path), tracking.event_changes_stream).isEmpty()


def test_itinerary_stream_replaces_whole_sets_in_any_landing_order(spark, tmp_path):
    """Made-up answers: newer ones with fewer routes, late old ones, failures, empty ones and repeats."""
    from wayfarer.plans import jobs

    def answer(event, fetched, landed, minutes, status=200, body=None):
        routes = [{"duration": m * 60, "legs": [{"mode": "WALK", "duration": 60}] * (m % 3)} for m in minutes]
        body = body or json.dumps({"plan": {"itineraries": routes}})
        return "routes", 1, event, event, T0 + timedelta(minutes=fetched), T0 + timedelta(minutes=landed), status, body

    payloads = [
        answer("a", 5, 6, [10, 11, 12]), answer("a", 9, 90, [20]), answer("a", 7, 95, [30, 31]), answer("a", 50, 96, []),
        answer("a", 51, 97, [40], 500), answer("a", 52, 98, [], body='{"plan": {"itin'),
        answer("b", 1, 99, [13, 14]), answer("b", 1, 2, [15]), answer("b", 1, 99, [13, 14]),
        answer("c", 1, 3, []), answer(None, 1, 4, [50]), answer("d", 1, 5, [16]), answer("d", 1, 5, [17]),
    ]
    old = T0 + timedelta(days=9)
    stored = [(f"{e}_ROUTE_{n}", e, 99, 0, 0, None, old) for e, n in (("a", 1), ("a", 4), ("c", 1))]
    legs = [(f"{o[0]}_LEG_{i}", o[0], i, "BUS", "7", "f", "t", 4, 9, 1, old) for o in stored for i in (1, 2)]
    rows = {"payloads": payloads, "route_options": stored, "route_legs": legs}
    for name in rows:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["option_id"]: (r["total_duration_min"], r["legs"], r["leg_min"])
           for r in jobs.stream_itineraries(spark, str(tmp_path), f"{tmp_path}/warehouse").collect()}
    assert got == {"a_ROUTE_1": (20, 2, 2), "b_ROUTE_1": (13, 1, 1), "b_ROUTE_2": (14, 2, 2), "c_ROUTE_1": (99, 2, 8),
                   "d_ROUTE_1": (16, 1, 1)}  # equal times: the larger body as text


def test_a_backlog_of_files_is_taken_side_by_side(spark, tmp_path):
    landing, seen = f"{tmp_path}/landing", []
    _alert_payloads(spark).repartition(5).write.parquet(landing)

    def take(df, batch_id):
        seen.append(df.count())

    assert sfeeds.take_landed(spark, landing, f"{tmp_path}/checkpoint", take) == 1
    assert seen == [_alert_payloads(spark).count()]
    assert sfeeds.take_landed(spark, landing, f"{tmp_path}/checkpoint", take) == 0
