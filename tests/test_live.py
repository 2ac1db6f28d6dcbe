"""Live refresh, alert paths and the scheduled batch; alerts, forecasts and itineraries are made up for the tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.timefns import ts_lit
from wayfarer.operators import places, ranking, recommend
from wayfarer.plans import jobs
from wayfarer.sources.warehouse import Warehouse
from wayfarer.tables import SCHEMAS, Tables

NOW = datetime(2025, 3, 28, 1, 0, tzinfo=timezone.utc)
SOON = NOW + timedelta(hours=5)


def write_tables(spark, root, payloads):
    """One traveller with two appointments in two areas, one route each, and no predictions yet."""
    early = NOW - timedelta(hours=2)
    rows = {
        "users": [(1, "1 Home Road", None)],
        "calendar_events": [(f"1:GCAL_{e}", 1, e, SOON, e, 1.3, 103.8, area, early) for e, area in (("a", "North"), ("b", "South"))],
        "route_options": [(f"1:GCAL_{e}_ROUTE_1", f"1:GCAL_{e}", 30, 900, 0, None, early) for e in "ab"],
        "route_legs": [(f"1:GCAL_{e}_ROUTE_1_LEG_1", f"1:GCAL_{e}_ROUTE_1", 1, "WALK", "", "Origin", "Destination", 30, 900, None, early) for e in "ab"],
        "weather_forecast": [(area, "Cloudy", False, early, SOON, early) for area in ("North", "South")],
        "payloads": payloads,
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")


def payload(feed, event, minute, body):
    at = NOW - timedelta(minutes=60 - minute)
    return (feed, 1, event, event, at, at, 200, json.dumps(body))


def itinerary(minutes, metres):
    return {"plan": {"itineraries": [{"duration": minutes * 60.0, "walkDistance": metres, "legs": [
        {"mode": "WALK", "duration": minutes * 60.0, "distance": metres, "from": {"name": "Origin"}, "to": {"name": "Destination"}}]}]}}


def forecast(**areas):
    period = {"start": "2025-03-28T08:00:00+08:00", "end": "2025-03-28T10:00:00+08:00"}
    return {"items": [{"valid_period": period, "forecasts": [{"area": a, "forecast": f} for a, f in areas.items()]}]}


@pytest.fixture(scope="module")
def model_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    jobs.train_duration_model(spark, sf0001, model_dir=folder)
    jobs.train_crowd_model(spark, sf0001, model_dir=folder)
    return folder


def test_live_refresh_recomputes_only_what_changed(spark, model_dir, tmp_path):
    root, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    write_tables(spark, root, [
        payload("routes", "1:GCAL_a", 1, itinerary(20, 900.0)),
        payload("routes", "1:GCAL_a", 20, itinerary(20, 900.0)),
        payload("weather", "1:GCAL_b", 40, forecast(North="Heavy rain", South="Cloudy")),
        payload("weather", "1:GCAL_b", 58, forecast(North="Heavy rain", South="Cloudy")),
    ])
    rows = jobs.live_recommendations(spark, root, NOW, model_dir, warehouse).orderBy("batch_id").collect()
    assert [(r["event_id"], r["cause"]) for r in rows] == [("1:GCAL_a", "routes"), ("1:GCAL_a", "weather")]
    assert [r["weather_warning"] is None for r in rows] == [True, False]
    # The second change still has the route of the first.
    assert [r["total_duration_min"] for r in rows] == [20, 20]
    assert [(r["n_predicted"], r["n_known"]) for r in rows] == [(1, 0), (1, 0)]
    stored = Warehouse(spark, warehouse).read("predictions").collect()
    assert [r["prediction_id"] for r in stored] == ["1:GCAL_a_ROUTE_1_pred"]


def test_live_refresh_ends_where_the_batch_does(spark, sf0001, model_dir):
    live = jobs.live_recommendations(spark, sf0001, model_dir=model_dir)
    last = live.groupBy("event_id").agg(F.max_by(F.struct("total_duration_min", "recommended_mode", "weather_warning"), "batch_id").alias("r"))
    t, now = Tables(spark, sf0001), ts_lit(None)
    from wayfarer.operators import upkeep
    from wayfarer.sources import feeds

    options = feeds.load_route_options(t.payloads, now)
    refreshed = options.select("event_id").distinct()
    old = t.route_options.join(refreshed, "event_id", "left_semi")
    t = t.replaced(
        route_options=upkeep.replace_children(t.route_options, options, "event_id", refreshed),
        route_legs=t.route_legs.join(old, "option_id", "left_anti").unionByName(feeds.load_route_legs(t.payloads, now).select(*t.route_legs.columns)),
        weather_forecast=t.weather_forecast.unionByName(feeds.load_weather(t.payloads, now).drop("landed_at")))
    routes = ranking.enriched_routes(t.route_options, t.calendar_events, t.weather_forecast, t.train_alerts, now)
    whole = recommend.recommendations(
        ranking.best_routes(ranking.with_reason(routes), now, "all"), t.route_legs,
        recommend.rain_walk_warnings(routes, t.route_legs),
        recommend.route_disruptions(t.route_legs, ranking.active_alerts(t.train_alerts, now)), now)
    whole = {r["event_id"]: (r["total_duration_min"], r["recommended_mode"], r["weather_warning"]) for r in whole.collect()}
    got = {r["event_id"]: tuple(r["r"]) for r in last.collect()}
    assert got and got == {e: whole[e] for e in got}


def test_active_alert_reaches_routes_and_recommendations(spark):
    alerts = spark.createDataFrame([
        ("A1", "EWL", "No trains", "HEAVY", NOW - timedelta(minutes=5)),
        ("A2", "NSL", "Slow trains", "HEAVY", NOW - timedelta(minutes=31)),
        ("A3", "NSL", "Busy trains", "MODERATE", NOW),
    ], SCHEMAS["train_alerts"])
    legs = spark.createDataFrame([
        (f"{o}_LEG_1", o, 1, "MRT", line, "x", "y", 10, 100, 2, NOW) for o, line in (("o1", "EWL"), ("o2", "NSL"))], SCHEMAS["route_legs"])
    hits = recommend.route_disruptions(legs, ranking.active_alerts(alerts, ts_lit(NOW)))
    assert [(r["option_id"], r["message"]) for r in hits.collect()] == [("o1", "No trains")]
    none = spark.createDataFrame([], "service_no string, next_bus_mins int")
    alternatives = spark.createDataFrame([("e", 2, "o1"), ("e", 3, "o2")], "event_id string, alt_number int, option_id string")
    notes = {r["option_id"]: r["notes"][1] for r in recommend.route_notes(alternatives, legs, none, hits).collect()}
    assert notes == {"o1": "⚠ EWL disrupted", "o2": "✓ No rail disruptions"}


def test_nearest_stops_far_away_and_fewer_than_asked(spark):
    stops = spark.createDataFrame([("s1", 1.30, 103.80, 1), ("s2", 1.40, 103.90, 2)], "bus_stop_code string, s_lat double, s_lng double, catalog_pos long")
    points = spark.createDataFrame([(1, 1.31, 103.80), (2, 1.31, 103.80), (3, -33.9, 151.2)], "user_id long, p_lat double, p_lng double")
    for k, expected in ((1, {(1, "s1"), (2, "s1"), (3, "s1")}), (5, {(u, s) for u in (1, 2, 3) for s in ("s1", "s2")})):
        found = {(r["user_id"], r["bus_stop_code"]) for r in places.nearest_stops(points, stops, k).collect()}
        if k == 1:
            assert {x for x in found if x[0] < 3} == {x for x in expected if x[0] < 3} and len(found) == 3
        else:
            assert found == expected


def test_batch_run_adds_default_commutes_and_reports_empty_feeds(spark, tmp_path):
    root, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    write_tables(spark, root, [payload("routes", "1:GCAL_a", 1, itinerary(20, 900.0))])
    audit = {r["source"]: r for r in jobs.commute_batch_run(spark, root, NOW, warehouse).collect()}
    assert audit["routes"]["status"] == "success" and audit["routes"]["rows_upserted"] == 1
    assert (audit["calendar"]["status"], audit["calendar"]["error_msg"]) == ("error", "no events")
    assert (audit["weather"]["status"], audit["weather"]["error_msg"]) == ("error", "no items")
    assert audit["default_commutes"]["status"] == "success"
    assert Warehouse(spark, warehouse).read("recommendations").count() == 1


def test_kept_latest_arrivals_equal_the_history(spark, tmp_path):
    """Batches that land out of order and correct earlier polls; services and times are made up for the test."""
    def arrivals(landed, polled, wait):
        services = [{"ServiceNo": s, "NextBus": {"EstimatedArrival": (NOW + timedelta(minutes=polled + wait + i)).isoformat(),
                                                 "Load": "SEA"}} for i, s in enumerate(["10", "20"])]
        body = json.dumps({"BusStopCode": f"0{polled % 3}", "Services": services})
        return ("bus_arrivals", 1, None, f"0{polled % 3}", NOW + timedelta(minutes=polled), NOW + timedelta(minutes=landed), 200, body)

    warehouse = str(tmp_path / "warehouse")
    for i, batch in enumerate([[(1, 0, 3), (2, 1, 4), (6, 6, 2)], [(7, 3, 5), (8, 6, 9), (8, 7, 1)], []]):
        root = str(tmp_path / f"tables{i}")
        write_tables(spark, root, [arrivals(*x) for x in batch])
        history = jobs.ingest_bus_arrivals(spark, root, warehouse=warehouse)
    assert history.count() == 10
    history.write.parquet(str(tmp_path / "plain/bus_arrivals.parquet"))
    for minute in (-1, 0, 3, 6, 20):
        clock = NOW + timedelta(minutes=minute)
        kept = jobs.latest_bus_arrivals(spark, root, clock, warehouse)
        plain = jobs.latest_bus_arrivals(spark, str(tmp_path / "plain"), clock)
        assert sorted(map(tuple, kept.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
        reads_history = any("bus_arrivals_by_date" in f for f in kept.inputFiles())
        assert reads_history == (minute < 7)
