"""Jobs that look back, the payload check and schema conformance, on rows made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.timefns import ts_lit
from wayfarer.operators import hindsight, incidents, upkeep
from wayfarer.plans import jobs
from wayfarer.sources.warehouse import Warehouse
from wayfarer.tables import SCHEMAS, Tables

T0 = datetime(2025, 3, 10, 9, 0, tzinfo=timezone.utc)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_conversion_counts_what_a_type_cannot_express(spark):
    rows = [("a", " 12 ", "2025-02-14T18:00:00+08:00", 7), ("b", "", "12:30", 3_000_000_000), ("c", "n/a", " 2025-02-05 13:30:00", None),
            ("d", "12.5", None, 1), ("e", None, "to be confirmed", -4)]
    old = spark.createDataFrame(rows, "id string, n string, t string, big long")
    want = spark.createDataFrame([], "id string, n int, t timestamp, big int, more double").schema
    defaults = {"t": ts_lit(T0)}
    new = {r["id"]: tuple(r)[1:] for r in upkeep.conform_schema(old, want, defaults).collect()}
    clock = T0.replace(tzinfo=None)
    assert new == {
        "a": (12, datetime(2025, 2, 14, 10), 7, None), "b": (None, clock, None, None),
        "c": (None, datetime(2025, 2, 5, 13, 30), None, None), "d": (None, clock, 1, None), "e": (None, clock, -4, None)}
    report = {r["column_name"]: tuple(r)[1:] for r in upkeep.conformance(old, want, defaults).collect()}
    assert report == {
        "id": ("kept", 5, 0, 0, 0, None, None), "n": ("cast", 5, 3, 0, 4, 12.0, 12.0),
        "t": ("cast", 5, 2, 3, 0, datetime(2025, 2, 5, 13, 30, tzinfo=timezone.utc).timestamp(), T0.timestamp()),
        "big": ("cast", 5, 1, 0, 2, -4.0, 7.0), "more": ("added", 5, 0, 0, 5, None, None)}


def test_every_stored_table_is_conformed(spark, sf0001, tmp_path):
    report = jobs.conform_schemas(spark, sf0001, warehouse=str(tmp_path)).collect()
    assert {r["change"] for r in report if not r["table_name"].endswith("_old")} == {"kept"}
    for name, current in jobs.CONFORMED.items():
        table = Warehouse(spark, str(tmp_path)).read(name)
        rows = [r for r in report if r["table_name"] == name]
        assert [r["column_name"] for r in rows] == table.columns == SCHEMAS[current].fieldNames()
        nulls = table.select(*[F.count_if(F.col(c).isNull()) for c in table.columns]).first()
        assert [r["nulls"] for r in rows] == list(nulls) and {r["rows"] for r in rows} == {table.count()}


def test_each_payload_gets_one_verdict(spark, tmp_path):
    bodies = [('{"items": [1]}', 200), ('{"items": [1]}', 200), ('{"items": [1]} {}', 200), ("<html>", 200), ("", 200),
              ('{"items": {}}', 200), ('{"items": []}', 200), ("[1]", 200), ('{"items": [1]}', 500)]
    rows = [("calendar", i % 2, None, None, T0, T0, status, body) for i, (body, status) in enumerate(bodies)]
    rows += [rows[0], ("steps", 1, None, None, at(900), T0, 200, "[1]"), ("position", 1, None, None, T0, T0, 200, "null")]
    spark.createDataFrame(rows, SCHEMAS["payloads"]).write.parquet(f"{tmp_path}/payloads.parquet")
    got = {(r["feed"], r["date"].day, r["verdict"]): (r["payloads"], r["travellers"])
           for r in jobs.quarantine_payloads(spark, str(tmp_path), f"{tmp_path}/warehouse").collect()}
    assert got == {
        ("calendar", 10, "accepted"): (2, 2), ("calendar", 10, "repeat"): (1, 1), ("calendar", 10, "unreadable"): (3, 2),
        ("calendar", 10, "empty"): (3, 2), ("calendar", 10, "http_error"): (1, 1), ("steps", 11, "accepted"): (1, 1),
        ("position", 10, "accepted"): (1, 1)}
    aside = Warehouse(spark, f"{tmp_path}/warehouse").read("quarantined_payloads")
    assert aside.count() == 4 and aside.columns == [*SCHEMAS["payloads"].fieldNames(), "verdict"]


def test_an_incident_lasts_half_an_hour_beyond_its_last_alert(spark):
    alerts = [(str(i), line, "m", severity, at(m)) for i, (line, severity, m) in enumerate([
        ("EW", "HEAVY", 0), ("EW", "HEAVY", 29), ("EW", "HEAVY", 59), ("EW", "MODERATE", 70), ("", "HEAVY", 0), ("NS", "HEAVY", 999)])]
    found = incidents.incidents(spark.createDataFrame(alerts, SCHEMAS["train_alerts"]), ts_lit(at(500)))
    assert {(r["began_at"], r["alerts"]) for r in found.collect()} == {
        (at(0).replace(tzinfo=None), 2), (at(59).replace(tzinfo=None), 1)}
    # Event a arrives as the first incident begins and b leaves as it ends; c has a way around, d crosses midnight.
    events = [(e, u, "t", at(m), "x", 1.3, 103.8, "A", None) for e, u, m in (("a", 1, 10), ("b", 1, 89), ("c", 2, 40), ("d", 2, 1000))]
    options = [(o, o[0], d, 0, 0, None, T0) for o, d in (("a1", 20), ("b1", 20), ("c1", 20), ("c2", 20), ("d1", 950))]
    legs = [(f"{o}_{i}", o, i, "MRT", line, "f", "t", 5, 9, 1, T0)
            for o, line in (("a1", "EW"), ("b1", "EW"), ("c1", "EW"), ("c2", "ew"), ("d1", "EW")) for i in (1, 2)]
    tables = [spark.createDataFrame(r, SCHEMAS[n]) for n, r in (("calendar_events", events), ("route_options", options), ("route_legs", legs))]
    got = {r["began_at"].minute: tuple(r)[4:] for r in incidents.incident_impact(found, *tables).collect()}
    # Event b leaves exactly when the first incident ends, so only the second hits it; d rides through both.
    assert got == {0: (3, 3, 2, 2), 59: (2, 2, 2, 2)}


def test_later_knowledge_never_changes_a_replayed_choice(spark, sf0001):
    t = Tables(spark, sf0001)
    as_known = lambda w, a: sorted(
        hindsight.routes_as_known(t.route_options, t.calendar_events, w, a, 60)
        .select("option_id", "route_rank", "reason").collect())
    before = as_known(t.weather_forecast, t.train_alerts)
    start = t.calendar_events.filter(F.col("nearest_weather_area").isNotNull()).select("nearest_weather_area", "start_time")
    # Rain that became known a minute before each start, and an alert after all of them.
    rain = start.select(F.col("nearest_weather_area").alias("area"), F.lit("Rain").alias("forecast"), F.lit(True).alias("is_rainy"),
                        F.col("start_time").alias("valid_start"), F.col("start_time").alias("valid_end"),
                        F.timestamp_seconds(F.unix_seconds("start_time") - 60).alias("fetched_at"))
    last = start.agg(F.max("start_time").alias("fetched_at")).select(
        F.lit("x").alias("alert_id"), F.lit("EW").alias("affected_line"), F.lit("late").alias("message"), F.lit("HEAVY").alias("severity"), "fetched_at")
    alerts = t.train_alerts.unionByName(last)
    assert as_known(t.weather_forecast, alerts) == before
    one = t.calendar_events.orderBy("event_id").limit(1)
    area = one.select(F.col("nearest_weather_area").alias("area"), F.col("start_time").alias("valid_start"))
    own = rain.join(area, ["area", "valid_start"], "left_semi")
    pick = lambda w: sorted(hindsight.routes_as_known(t.route_options, one, w, alerts, 60).select("option_id", "reason").collect())
    assert pick(t.weather_forecast.unionByName(own)) == pick(t.weather_forecast)
