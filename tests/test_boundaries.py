"""Hand-worked boundary cases of the business rules, on rows built here."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_m, within_bounds
from wayfarer.functions.timefns import ts_lit
from wayfarer.ml import features as mlf
from wayfarer.operators import itinerary, outcomes, places, ranking, recommend, upkeep
from wayfarer.operators.snapshots import newest_by_service
from wayfarer.sources import feeds
from wayfarer.tables import SCHEMAS

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def payloads(spark, rows):
    """rows: (feed, user_id, event_id, request_key, fetched_at, landed_at, http_status, body)."""
    return spark.createDataFrame(rows, SCHEMAS["payloads"])


def route_body(itins):
    import json

    return json.dumps({"plan": {"itineraries": itins}})


def test_route_rounding_fares_and_services(spark):
    body = route_body([
        {"duration": 150.0, "walkDistance": 10.5, "fare": "$1.85",
         "legs": [{"mode": "WALK", "duration": 150.0, "distance": 2.5},
                  {"routeId": "", "route": {"shortName": "65"}, "mode": "BUS", "duration": 90.0,
                   "intermediateStops": ["a", "b"]},
                  {"route": "65", "mode": "SUBWAY"}, {"duration": 30.0}]},
        {"duration": 210.0, "fare": "N/A", "legs": []},
        {"duration": 270.0},
    ])
    t0 = ts(2025, 3, 29, 0, 0)
    p = payloads(spark, [("routes", 1, "1:GCAL_a", "1:GCAL_a", t0, t0, 200, body)])
    o = {r["option_id"]: r for r in feeds.load_route_options(p).collect()}
    assert [o[f"1:GCAL_a_ROUTE_{n}"]["total_duration_min"] for n in (1, 2, 3)] == [2, 4, 4]
    assert float(o["1:GCAL_a_ROUTE_1"]["fare"]) == 1.85 and float(o["1:GCAL_a_ROUTE_2"]["fare"]) == 0
    assert float(o["1:GCAL_a_ROUTE_3"]["fare"]) == 0
    assert o["1:GCAL_a_ROUTE_1"]["walk_distance_m"] == 10
    # BUS, SUBWAY and the leg without a mode count as transit: 3 - 1 transfers.
    assert o["1:GCAL_a_ROUTE_1"]["num_transfers"] == 2
    legs = {r["leg_sequence"]: r for r in feeds.load_route_legs(p).filter(F.col("option_id").endswith("_1")).collect()}
    assert legs[1]["mode"] == "WALK" and legs[1]["num_stops"] is None and legs[1]["distance_m"] == 2
    assert legs[2]["service_no"] == "65" and legs[2]["num_stops"] == 3
    assert legs[3]["service_no"] == "" and legs[3]["mode"] == "MRT"
    assert legs[4]["mode"] == "WALK" and legs[4]["from_name"] == ""


def test_arrival_etas(spark):
    import json

    t0 = ts(2025, 3, 29, 0, 0, 0)
    body = json.dumps({"Services": [
        {"ServiceNo": "10", "NextBus": {"EstimatedArrival": "2025-03-29T07:55:00+08:00", "Load": "SEA"},
         "NextBus2": {"EstimatedArrival": "2025-03-29T08:02:30+08:00"}},
        {"ServiceNo": "11", "NextBus": {"EstimatedArrival": ""}},
        {"ServiceNo": "12", "NextBus": {"EstimatedArrival": "2025-03-29T08:03:30+08:00"}, "NextBus2": {"EstimatedArrival": ""}},
    ]})
    p = payloads(spark, [("bus_arrivals", 1, None, "01012", t0, t0, 200, body),
                         ("bus_arrivals", 1, None, "01013", t0, t0, 500, "<html></html>")])
    rows = {r["service_no"]: r for r in feeds.load_bus_arrivals(p).collect()}
    assert set(rows) == {"10", "12"}
    assert rows["10"]["next_bus_mins"] == 0 and rows["10"]["next_bus2_mins"] == 2
    assert rows["12"]["next_bus_mins"] == 4 and rows["12"]["next_bus2_mins"] is None and rows["12"]["load"] == ""


def test_weather_rain_words_and_alert_window(spark):
    import json

    t0 = ts(2025, 3, 29, 0, 0)
    body = json.dumps({"area_metadata": [], "items": [{"valid_period": {"start": "2025-03-29T08:00:00+08:00",
                                                                        "end": "2025-03-29T10:00:00+08:00"},
                                                       "forecasts": [{"area": "A", "forecast": "Thundery Showers"},
                                                                     {"area": "B", "forecast": "Cloudy"}]}]})
    p = payloads(spark, [("weather", 1, None, None, t0, t0, 200, body)])
    rain = {r["area"]: r["is_rainy"] for r in feeds.load_weather(p).collect()}
    assert rain == {"A": True, "B": False}
    alerts = spark.createDataFrame(
        [("a1", "NS", "heavy", "HEAVY", ts(2025, 3, 29, 9, 30)), ("a2", "NS", "heavy", "HEAVY", ts(2025, 3, 29, 9, 30, 1)),
         ("a3", "NS", "slow", "MODERATE", ts(2025, 3, 29, 9, 50))], SCHEMAS["train_alerts"])
    got = [r["alert_id"] for r in ranking.active_alerts(alerts, ts_lit(ts(2025, 3, 29, 10, 0))).collect()]
    assert got == ["a2"]


def test_bounds_and_walk_metrics(spark):
    df = spark.createDataFrame([(1.15, 103.6), (0.0, 0.0), (None, 103.8)], "lat double, lng double")
    assert [r["lat"] for r in df.filter(within_bounds(F.col("lat"), F.col("lng"))).collect()] == [1.15]
    best = spark.createDataFrame([(1, "e", "o", False)], "user_id long, event_id string, option_id string, is_rainy boolean")
    ev = spark.createDataFrame([("e", 1.31, 103.8)], "event_id string, dest_lat double, dest_lng double")
    org = spark.createDataFrame([(1, 1.30, 103.8)], "user_id long, origin_lat double, origin_lng double")
    modes = spark.createDataFrame([("o", False)], "option_id string, is_walk_only boolean")
    r = places.walk_alternatives(best, ev, org, modes).collect()[0]
    assert round(r["distance_m"], 2) == 1111.95
    assert (r["walk_min"], r["steps"], r["kcal"], r["offered"]) == (13, 1483, 70, True)


def _routes(spark, rows, rainy=False, alert=None):
    opts = spark.createDataFrame([(f"o{i}", "e", d, w, t, f, None) for i, (d, t, w, f) in enumerate(rows, 1)],
                                 SCHEMAS["route_options"]).withColumn("fare", F.col("fare"))
    ev = spark.createDataFrame([("e", 1, "t", ts(2025, 3, 30, 10, 0), "x", 1.3, 103.8, "A", None)], SCHEMAS["calendar_events"])
    wx = spark.createDataFrame([("A", "Rain", rainy, ts(2025, 3, 30, 0), ts(2025, 3, 30, 2), ts(2025, 3, 29, 23))],
                               SCHEMAS["weather_forecast"])
    al = spark.createDataFrame([] if alert is None else [alert], SCHEMAS["train_alerts"])
    return ranking.with_reason(ranking.enriched_routes(opts, ev, wx, al, ts_lit(ts(2025, 3, 30, 0, 0))))


def test_rank_and_reason_labels(spark):
    from decimal import Decimal

    r = {x["option_id"]: x for x in _routes(spark, [(30, 1, 500, Decimal("2")), (35, 0, 600, Decimal("0")),
                                                     (40, 2, 700, Decimal("1"))]).collect()}
    assert r["o1"]["reason"] == "✓ Fastest (30 min)"
    assert r["o2"]["reason"] == "✓ Direct — no transfers"
    assert r["o3"]["reason"] == "✓ Cheapest fare"
    assert r["o1"]["leave_by"] == datetime(2025, 3, 30, 9, 20) and r["o1"]["estimated_arrival"] == datetime(2025, 3, 30, 9, 50)
    wet = {x["option_id"]: x for x in _routes(spark, [(30, 1, 401, None), (40, 1, 400, None)], rainy=True).collect()}
    assert wet["o2"]["route_rank"] == 1 and wet["o1"]["route_rank"] == 2
    assert wet["o1"]["reason"] == "⚠ Rain — 401m exposed walk"
    dry = {x["option_id"]: x for x in _routes(spark, [(30, 1, 401, None), (40, 1, 400, None)]).collect()}
    assert dry["o1"]["route_rank"] == 1


def test_departure_times(spark):
    df = spark.createDataFrame([(ts(2025, 3, 30, 10, 0), 35)], "s timestamp, d int")
    from wayfarer.functions.timefns import add_minutes

    r = df.select(add_minutes(F.col("s"), -(F.col("d") + 10)).alias("l"), add_minutes(F.col("s"), F.lit(-10)).alias("a")).collect()[0]
    assert (r["l"], r["a"]) == (datetime(2025, 3, 30, 9, 15), datetime(2025, 3, 30, 9, 50))


def _legs(spark, rows):
    return spark.createDataFrame([(f"{o}_L{s}", o, s, m, svc, "f", "t", d, 100, n, None) for o, s, m, svc, d, n in rows],
                                 SCHEMAS["route_legs"])


def test_modes_segments_and_summary(spark):
    legs = _legs(spark, [("a", 1, "WALK", "", 3, None), ("a", 2, "MRT", "NE", 10, 5), ("a", 3, "LRT", "SE", 5, 2),
                         ("a", 4, "BUS", "65", 8, 4), ("b", 1, "BUS", "10", 5, 2), ("b", 2, "WALK", "", 2, None),
                         ("b", 3, "BUS", "12", 5, 0), ("c", 1, "FERRY", "", 20, 1), ("c", 2, "WALK", "", 1, None)])
    opts = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "option_id string")
    s = {r["option_id"]: r["summary"] for r in itinerary.itinerary_summaries(opts, legs).collect()}
    assert s["a"] == "🚶 3m → 🚇🚈 MRT+LRT 15m → 🚌 65 8m/4st"
    assert s["b"] == "🚌 10 5m/2st → 🚶 2m → 🚌 12 5m"
    assert s["c"] == "🚶 1m" and s["d"] == "(no legs)"
    m = {r["option_id"]: r for r in itinerary.route_modes(legs).collect()}
    assert m["b"]["mode_label"] == "Direct Bus" and m["a"]["mode_label"] == "Bus + MRT and LRT"
    assert m["a"]["rail_label"] == "MRT/LRT" and m["c"]["is_walk_only"] is False


def test_bus_wait(spark):
    best = spark.createDataFrame([("e1", "o1", ts(2025, 3, 30, 10), 30), ("e2", "o2", ts(2025, 3, 30, 10), 30)],
                                 "event_id string, option_id string, start_time timestamp, total_duration_min int")
    legs = _legs(spark, [("o1", 1, "BUS", "5", 10, 2), ("o2", 1, "BUS", "12", 10, 2)])
    arr = spark.createDataFrame([("s", "5", 5, 9, "SEA", ts(2025, 3, 30, 0)), ("s", "12", 12, 20, "SEA", ts(2025, 3, 30, 0))],
                                SCHEMAS["bus_arrivals"])
    now = ts_lit(ts(2025, 3, 30, 1))
    r = {x["event_id"]: x["extra_wait_min"] for x in recommend.leave_now_arrivals(best, legs, newest_by_service(arr, now), now).collect()}
    assert r == {"e1": 0, "e2": 7}


def test_address_terms(spark):
    a = spark.createDataFrame([("8 Elm Rd, Blk 2, Singapore 123456",), ("Blk 5 S123456",)], "address string")
    got = {}
    for r in places.address_candidates(a).orderBy("address", "priority").collect():
        got.setdefault(r["address"], []).append(r["term"])
    assert got["8 Elm Rd, Blk 2, Singapore 123456"] == ["123456", "8 Elm Rd, Blk 2, Singapore 123456",
                                                         "8 Elm Rd, Blk 2 123456", "8 Elm Rd"]
    assert got["Blk 5 S123456"] == ["Blk 5 S123456"]


def test_asof_and_nearest_snapshots(spark):
    trips = spark.createDataFrame([("p", "s", "7", ts(2025, 3, 30, 9, 0))],
                                  "prediction_id string, bus_stop_code string, service_no string, start_time timestamp")
    arr = spark.createDataFrame([("s", "7", 1, 2, "SEA", ts(2025, 3, 30, 8, 50)), ("s", "7", 3, 4, "LSD", ts(2025, 3, 30, 9, 2))],
                                SCHEMAS["bus_arrivals"])
    a = outcomes.asof_bus_snapshots(trips, arr).collect()[0]
    n = outcomes.nearest_bus_snapshots(trips, arr).collect()[0]
    assert a["snap_fetched_at"] == datetime(2025, 3, 30, 8, 50)
    assert n["snap_fetched_at"] == datetime(2025, 3, 30, 9, 2) and n["minutes_apart"] == 2


def test_stop_name_prefix_needs_five_characters(spark):
    stops = spark.createDataFrame([("1.0", "Park Lane", 1.3, 103.8, 1), ("2", "Opp Blk 12 Garden Sch", 1.3, 103.8, 2)],
                                  SCHEMAS["bus_stops"])
    names = spark.createDataFrame([("Park",), ("OPP BLK 12 GARDEN STN",), (" park lane ",)], "to_name string")
    r = {x["to_name"]: (x["bus_stop_code"], x["match"]) for x in places.match_stop_names(names, stops).collect()}
    assert r["Park"] == (None, None)
    assert r["OPP BLK 12 GARDEN STN"] == ("2", "prefix")
    assert r[" park lane "] == ("1", "exact")


def test_features_and_cold_start_label(spark):
    # Friday 28 March 2025, 08:00 local.
    inp = spark.createDataFrame([("o", 40, 12, 500, 1, True, 8, 4, "LSD", ts(2025, 3, 28, 0, 0))],
                                "option_id string, base_duration int, next_bus_mins int, walk_distance_m int, "
                                "num_transfers int, is_rainy boolean, hour_of_day int, day_of_week int, load string, "
                                "start_time timestamp")
    f = mlf.duration_features(inp).collect()[0]
    assert (f["rush_hour"], f["is_weekend"], f["bus_crowd_score"]) == (1, 0, 2)
    s = mlf.duration_features(inp, "sunday").collect()[0]
    assert (s["day_of_week"], s["is_weekend"], s["rush_hour"]) == (5, 1, 0)
    assert mlf.cold_start_durations(mlf.duration_features(inp)).collect()[0]["label_min"] == 65


def test_merge_keeps_actuals(spark):
    cur = spark.createDataFrame([("p", 40, 44)], "prediction_id string, predicted_min int, actual_min int")
    upd = spark.createDataFrame([("p", 38), ("q", 20)], "prediction_id string, predicted_min int")
    r = {x["prediction_id"]: x for x in upkeep.merge_columns(cur, upd, ["prediction_id"], ["predicted_min"]).collect()}
    assert (r["p"]["predicted_min"], r["p"]["actual_min"]) == (38, 44)
    assert (r["q"]["predicted_min"], r["q"]["actual_min"]) == (20, None)


@pytest.mark.parametrize("n,expect", [(6, None), (7, 10.0)])
def test_evaluation_needs_seven_rows(spark, n, expect):
    rows = [(f"p{i}", "e", 30, 40, "rf", None, ts(2025, 3, 29), "SEA", "SEA", "o", None, None, None) for i in range(n)]
    p = spark.createDataFrame(rows, SCHEMAS["predictions"])
    out = outcomes.evaluate(p, ts_lit(ts(2025, 3, 30))).collect()
    if expect is None:
        assert out == []
    else:
        assert out[0]["mae"] == expect and out[0]["drift"] is False and out[0]["crowd_accuracy"] == 1.0


def test_backfill_rail_and_walk_rules(spark):
    start = ts(2025, 3, 29, 9, 0)
    ev = spark.createDataFrame([(e, 1, "t", start, "x", 1.3, 103.8, "A", None) for e in ("e1", "e2", "e3", "e4")],
                               SCHEMAS["calendar_events"])
    opts = spark.createDataFrame([(f"o{i}", f"e{i}", 40, 0, 0, None, None) for i in range(1, 5)], SCHEMAS["route_options"])
    legs = _legs(spark, [("o1", 1, "MRT", "NS", 40, 3), ("o2", 1, "LRT", "SE", 40, 3), ("o3", 1, "MRT", "EW", 40, 3),
                         ("o4", 1, "WALK", "", 40, None)])
    preds = spark.createDataFrame([(f"p{i}", f"e{i}", 40, None, "rf", None, start, "SEA", None, f"o{i}", None, None, None)
                                   for i in range(1, 5)], SCHEMAS["predictions"])
    alerts = spark.createDataFrame([("a", "EW", "heavy delay", "HEAVY", ts(2025, 3, 29, 9, 10))], SCHEMAS["train_alerts"])
    arr = spark.createDataFrame([], SCHEMAS["bus_arrivals"])
    out = outcomes.backfill_durations(preds, ev, opts, legs, arr, alerts, spark.createDataFrame([], SCHEMAS["alighting_polls"]),
                                      ts_lit(ts(2025, 3, 30)))
    got = {r["prediction_id"]: r["actual_min"] for r in out.collect()}
    assert got == {"p1": 44, "p2": 47, "p3": 60, "p4": 40}


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(1.30, 103.8, 1.31, 103.8)], "a double, b double, c double, d double")
    d = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()[0]["m"]
    assert abs(d - 1111.95) < 0.01


def test_backfill_bus_rules(spark):
    now, start = ts(2025, 3, 29, 10, 0), ts(2025, 3, 29, 9, 0)
    ev = spark.createDataFrame([(f"e{i}", 1, "t", start, "x", 1.3, 103.8, "A", None) for i in range(1, 5)],
                               SCHEMAS["calendar_events"])
    opts = spark.createDataFrame([(f"o{i}", f"e{i}", 40, 0, 0, None, None) for i in range(1, 5)], SCHEMAS["route_options"])
    legs = _legs(spark, [(f"o{i}", 1, "BUS", "7", 40, 3) for i in range(1, 5)])
    stops = {1: ("B", "LIVE", "7"), 2: ("B", "BAD", "7"), 3: ("B", None, "7"), 4: (None, None, None)}
    preds = spark.createDataFrame([(f"p{i}", f"e{i}", 40, None, "rf", None, start, "SEA", None, f"o{i}", *stops[i])
                                   for i in range(1, 5)], SCHEMAS["predictions"])
    arrivals = spark.createDataFrame([
        ("B", "7", 3, None, "SEA", ts(2025, 3, 29, 8, 59)),
        ("Z", "9", 99, None, "SEA", start + timedelta(seconds=40)),  # polled after the start
    ], SCHEMAS["bus_arrivals"])
    alerts = spark.createDataFrame([], SCHEMAS["train_alerts"])
    minute = lambda m: start + timedelta(minutes=m)
    polls = [
        ("LIVE", "7", minute(-5), 200, minute(2)), ("LIVE", "7", minute(3), 500, minute(4)),
        ("LIVE", "7", minute(4), 200, None), ("LIVE", "7", minute(5), 200, minute(1)), ("LIVE", "8", minute(6), 200, minute(7)),
        ("LIVE", "7", minute(20), 200, minute(30) + timedelta(seconds=59)), ("LIVE", "7", minute(25), 200, minute(26)),
        ("BAD", "7", minute(10), 404, minute(12)), ("BAD", "7", minute(61), 200, minute(70)),  # after now
    ]
    polls = spark.createDataFrame(polls + polls[5:6], SCHEMAS["alighting_polls"])
    out = outcomes.backfill_durations(preds, ev, opts, legs, arrivals, alerts, polls, ts_lit(now)).collect()
    assert {r["prediction_id"]: (r["actual_min"], r["actual_source"]) for r in out} == {
        "p1": (3 + 10, "bus_live"), "p2": (40 + 3, "bus_boarding_wait"),
        "p3": (40 + 3, "bus_boarding_wait"), "p4": (40 + 3, "bus_any_service"),
    }


def test_payloads_meet_their_archived_copies_in_a_fixed_number_of_parts(spark, tmp_path):
    from wayfarer.plans.jobs import archive_feed, not_archived
    from wayfarer.tables import SCHEMAS

    # A made-up payload.
    rows = spark.createDataFrame([("weather", 1, None, None, datetime(2025, 3, 1), datetime(2025, 3, 1), 200, "{}")], SCHEMAS["payloads"])
    archive_feed(rows, f"{tmp_path}/archive")
    new = not_archived(rows, f"{tmp_path}/archive")
    assert "REPARTITION_BY_NUM" in new._jdf.queryExecution().executedPlan().toString()
    assert new.isEmpty()


def test_archive_adds_only_what_has_landed_since(spark, tmp_path):
    from wayfarer.plans.jobs import archive_feed

    def landed(*bodies):
        at = ts(2025, 3, 29, 9, 0)
        return spark.createDataFrame([("weather", 1, None, "k", at, at, 200, b) for b in bodies], SCHEMAS["payloads"])

    path = f"{tmp_path}/archive"
    for bodies in (("a", "b", "b"), ("a", "b", "b"), ("a", "b", "b", "b", "c")):
        archive_feed(landed(*bodies), path)
        assert sorted(r["body"] for r in spark.read.parquet(path).collect()) == sorted(bodies)


def test_any_service_look_up_is_spread_over_each_day(spark, monkeypatch):
    buckets, join = [], outcomes.asof_join

    def watched(left, right, keys, *args, **options):
        if keys == ["_k"]:
            buckets.append(options.get("bucket", outcomes.DAY_US))
        return join(left, right, keys, *args, **options)

    monkeypatch.setattr(outcomes, "asof_join", watched)
    names = ("predictions", "calendar_events", "route_options", "route_legs", "bus_arrivals", "train_alerts", "alighting_polls")
    outcomes.backfill_durations(*[spark.createDataFrame([], SCHEMAS[n]) for n in names], ts_lit(ts(2025, 3, 30)))
    assert len(buckets) == 1 and buckets[0] <= outcomes.DAY_US / 100
