"""Runnable jobs over a folder of stored tables.

Every job takes ``(spark, root, ...)`` where ``root`` holds one
``{table}.parquet`` per stored table, and returns a lazy DataFrame.  ``as_of``
(a datetime or ISO string, UTC when naive) is the moment the job runs at:
feed rows fetched later are invisible, so history can be replayed.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.timefns import local_date, ts_lit, utc_date
from wayfarer.ml import features as mlf
from wayfarer.ml import models
from wayfarer.operators import itinerary, outcomes, outlook, places, ranking, recommend, upkeep
from wayfarer.operators.snapshots import kept_latest, latest_as_of, newest_by_service
from wayfarer.session import ensure_utc, work_dir
from wayfarer.sources import feeds
from wayfarer.streaming import feeds as sfeeds
from wayfarer.streaming import tracking
from wayfarer.sources.warehouse import Timer, Warehouse, audit_row
from wayfarer.tables import PRIMARY_KEYS, SCHEMAS, Tables, table_path


LATEST_ARRIVALS = "latest_bus_arrivals"
#: What several steps of one run look up; a run that has written them gives them with its tables.
NEWEST_BY_SERVICE, SCORING_INPUTS, LEAVE_TIMES = "newest_by_service", "scoring_inputs", "leave_times"
LABELLED_SNAPSHOTS = "labelled_snapshots"


def _ctx(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None):
    """The stored tables and the clock; with a warehouse, arrivals are those that it keeps."""
    ensure_utc(spark)
    tables = Tables(spark, root)
    return tables.replaced(**_kept_arrivals(Warehouse(spark, warehouse)) if warehouse else {}), ts_lit(as_of)


# ---------------------------------------------------------------- ranking


def active_alerts(spark: SparkSession, root: str, as_of=None, limit: int | None = None) -> DataFrame:
    """Heavy rail disruptions of the last thirty minutes, newest first."""
    t, now = _ctx(spark, root, as_of)
    return ranking.active_alerts(t.train_alerts, now, limit)


def latest_weather_by_event(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every appointment with the newest forecast of its weather area."""
    t, now = _ctx(spark, root, as_of)
    return ranking.latest_weather_by_event(t.calendar_events, t.weather_forecast, now)


def _latest_arrivals(t: Tables, now) -> DataFrame:
    return latest_as_of(t.bus_arrivals, ["bus_stop_code", "service_no"], now, t.given(LATEST_ARRIVALS))


def latest_bus_arrivals(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The newest arrival snapshot of every service at every stop."""
    t, now = _ctx(spark, root, as_of, warehouse)
    return _latest_arrivals(t, now)


def _enriched(t: Tables, now, future_only: bool = False) -> DataFrame:
    events = ranking.future_events(t.calendar_events, now) if future_only else t.calendar_events
    return ranking.enriched_routes(t.route_options, events, t.weather_forecast, t.train_alerts, now)


def enriched_routes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every option of every appointment, ranked, with weather, alert and departure times."""
    t, now = _ctx(spark, root, as_of)
    return _enriched(t, now)


def explain_routes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each ranked option with the reason it is worth taking."""
    t, now = _ctx(spark, root, as_of)
    return ranking.with_reason(_enriched(t, now)).select("option_id", "event_id", "route_rank", "reason")


def _best(t: Tables, now, scope: str = "next") -> DataFrame:
    routes = ranking.with_reason(_enriched(t, now, future_only=(scope == "next")))
    return ranking.best_routes(routes, now, scope)


def best_routes(spark: SparkSession, root: str, as_of=None, scope: str = "next") -> DataFrame:
    """Per user, the top-ranked route of the next appointment that has routes."""
    t, now = _ctx(spark, root, as_of)
    return _best(t, now, scope)


# ---------------------------------------------------------------- itineraries


def first_transit_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each option's first leg under each of the four transit rules."""
    t, _ = _ctx(spark, root)
    return itinerary.first_transit_legs(t.route_legs).drop("to_name")


def walking_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Total walking minutes of every route option."""
    t, _ = _ctx(spark, root)
    return itinerary.walking_minutes(t.route_options, t.route_legs)


def route_modes(spark: SparkSession, root: str) -> DataFrame:
    """Mode label, rail label and walk-only flag per option."""
    t, _ = _ctx(spark, root)
    return itinerary.route_modes(t.route_legs)


def merge_rail_legs(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive rail legs collapsed into single segments."""
    t, _ = _ctx(spark, root)
    return itinerary.merge_rail_legs(t.route_legs)


def itinerary_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One compact itinerary line per option."""
    t, _ = _ctx(spark, root)
    return itinerary.itinerary_summaries(t.route_options, t.route_legs)


def journey_steps(spark: SparkSession, root: str) -> DataFrame:
    """Step-by-step directions with display names."""
    t, _ = _ctx(spark, root)
    return itinerary.journey_steps(t.route_legs)


# ---------------------------------------------------------------- recommendations


def _by_service(t: Tables, now) -> DataFrame:
    if t.given(NEWEST_BY_SERVICE) is not None:
        return t.given(NEWEST_BY_SERVICE)
    kept = t.given(LATEST_ARRIVALS) is not None
    return newest_by_service(_latest_arrivals(t, now) if kept else t.bus_arrivals, now)


def live_departures(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Next two departures of the first transit leg of each recommended route."""
    t, now = _ctx(spark, root, as_of, warehouse)
    return recommend.live_departures(_best(t, now), t.route_legs, _by_service(t, now), now)


def leave_now_arrivals(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Arrival time and slack when leaving now on the recommended route."""
    t, now = _ctx(spark, root, as_of, warehouse)
    return recommend.leave_now_arrivals(_best(t, now), t.route_legs, _by_service(t, now), now)


def rain_walk_warnings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Warnings for long walking legs of options whose destination expects rain."""
    t, now = _ctx(spark, root, as_of)
    return recommend.rain_walk_warnings(_enriched(t, now), t.route_legs)


def route_disruptions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active heavy alerts matched to the options whose rail lines they affect."""
    t, now = _ctx(spark, root, as_of)
    return recommend.route_disruptions(t.route_legs, ranking.active_alerts(t.train_alerts, now))


def alternatives_by_duration(spark: SparkSession, root: str, as_of=None, k: int | None = None) -> DataFrame:
    """Each next appointment's other options by planned duration."""
    t, now = _ctx(spark, root, as_of)
    return recommend.alternatives_by_duration(_best(t, now), _enriched(t, now, future_only=True), k)


def alternatives_by_arrival(spark: SparkSession, root: str, as_of=None, k: int | None = 3) -> DataFrame:
    """Each next appointment's other options by duration plus the first bus wait."""
    t, now = _ctx(spark, root, as_of)
    return recommend.alternatives_by_arrival(_best(t, now), _enriched(t, now, future_only=True), t.route_legs,
                                             _by_service(t, now), k)


def route_notes(spark: SparkSession, root: str, as_of=None, k: int | None = None) -> DataFrame:
    """Ordered human notes for each alternative of each next appointment, or for its ``k`` earliest."""
    t, now = _ctx(spark, root, as_of)
    by_service = _by_service(t, now)
    alts = recommend.alternatives_by_arrival(_best(t, now), _enriched(t, now, future_only=True), t.route_legs,
                                             by_service, k)
    dis = recommend.route_disruptions(t.route_legs, ranking.active_alerts(t.train_alerts, now))
    return recommend.route_notes(alts, t.route_legs, by_service, dis)


def _recommendation_rows(t: Tables, now) -> DataFrame:
    best = _best(t, now)
    warnings = recommend.rain_walk_warnings(best, t.route_legs)
    dis = recommend.route_disruptions(t.route_legs, ranking.active_alerts(t.train_alerts, now))
    return recommend.recommendations(best, t.route_legs, warnings, dis, now)


def build_recommendations(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """One recommendation per user's next appointment, upserted by event_id into the
    warehouse's recommendations table, with an audit row for the stage."""
    t, now = _ctx(spark, root, as_of)
    wh = Warehouse(spark, warehouse or work_dir(spark, "warehouse"))
    with Timer() as tm:
        rows = wh.write("recommendations_batch", _recommendation_rows(t, now))
        stored = upkeep.upsert(wh.read("recommendations"), rows, ["event_id"])
        wh.write("recommendations", stored)
        n = rows.count()
    wh.append("pipeline_runs", audit_row(spark, "transform", n, tm.ms, "success" if n else "error",
                                         None if n else "no route rows"))
    return rows


def _best_ahead(t: Tables, now) -> DataFrame:
    """The top-ranked route of every future appointment."""
    return ranking.best_routes(ranking.with_reason(_enriched(t, now, future_only=True)), now, "all")


def day_plans(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every traveller's coming appointments in order, with route, leave time and clashing trips."""
    t, now = _ctx(spark, root, as_of)
    return outlook.day_plans(ranking.future_events(t.calendar_events, now), _best_ahead(t, now))


def planned_ridership(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Travellers that the recommended trips put on each service per half hour, beside how full its buses usually are."""
    t, now = _ctx(spark, root, as_of)
    return outlook.planned_ridership(_best_ahead(t, now), t.route_legs, t.bus_arrivals.filter(F.col("fetched_at") <= now))


def traveller_briefing(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Where each traveller goes next and how long until leaving, with route, departure, warnings and prediction.

    Without a planned route the next appointment is told, and without one the default commute.
    """
    t, now = _ctx(spark, root, as_of, warehouse)
    best = _best(t, now)
    upcoming = places.next_events(t.calendar_events, now)
    resolved = places.geocode(places.user_addresses(t.users), feeds.geocode_answers(t.payloads, now))
    default = places.default_destinations(t.users, upcoming, resolved, _origins(t, now), as_of)
    return recommend.briefing(
        t.users, best.join(t.calendar_events.select("event_id", "location_raw"), "event_id"), upcoming.unionByName(default),
        _recommendation_rows(t, now), recommend.live_departures(best, t.route_legs, _by_service(t, now), now),
        t.predictions.filter(F.col("predicted_at") <= now), now)


def recommendation_documents(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One nested document per appointment with routes: header, recommended route, alternatives."""
    t, now = _ctx(spark, root, as_of)
    ranked = ranking.with_reason(_enriched(t, now))
    wx = ranking.latest_weather_by_event(t.calendar_events, t.weather_forecast, now)
    return recommend.recommendation_documents(ranked, t.calendar_events, t.route_legs, _by_service(t, now), wx)


# ---------------------------------------------------------------- feeds


def _wh(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or work_dir(spark, "warehouse"))


def _opt_lit(as_of):
    return None if as_of is None else ts_lit(as_of)


def _calendar_upsert(t: Tables, now, feed_clock):
    """New calendar rows (geocoded, with weather area) and the stored table before the upsert."""
    items = feeds.calendar_items(t.payloads, feed_clock)
    stored = t.calendar_events
    answers = feeds.geocode_answers(t.payloads, feed_clock)
    reuse = (items.join(stored.filter(F.col("dest_lat").isNotNull() & F.col("dest_lng").isNotNull())
                        .select("event_id", "location_raw", "dest_lat", "dest_lng"),
                        on=["event_id", "location_raw"], how="inner"))
    misses = items.join(reuse.select("event_id"), on="event_id", how="left_anti")
    loc = places.geocode(misses.select(F.col("location_raw").alias("address")), answers)
    direct = (misses.join(loc.filter(F.col("lat").isNotNull()).select(F.col("address").alias("location_raw"), "lat", "lng"),
                          on="location_raw", how="inner")
              .withColumnRenamed("lat", "dest_lat").withColumnRenamed("lng", "dest_lng"))
    rest = misses.join(direct.select("event_id"), on="event_id", how="left_anti")
    work = places.geocode(t.users.select(F.col("work_address").alias("address")), answers).filter(F.col("lat").isNotNull())
    via_work = (rest.drop("location_raw")
                .join(t.users.select("user_id", F.col("work_address").alias("location_raw")), on="user_id", how="inner")
                .join(work.select(F.col("address").alias("location_raw"), F.col("lat").alias("dest_lat"),
                                  F.col("lng").alias("dest_lng")), on="location_raw", how="inner"))
    cols = ["event_id", "user_id", "title", "start_time", "location_raw", "dest_lat", "dest_lng", "fetched_at"]
    located = reuse.select(*cols).unionByName(direct.select(*cols)).unionByName(via_work.select(*cols))
    areas = places.assign_weather_areas(located, feeds.weather_areas(t.payloads, feed_clock))
    new = located.join(areas.select("event_id", "nearest_weather_area"), on="event_id", how="left").select(
        "event_id", "user_id", "title", "start_time", "location_raw", "dest_lat", "dest_lng", "nearest_weather_area",
        F.col("fetched_at").alias("ingested_at"))
    return new, stored


def ingest_calendar_events(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Landed calendar responses geocoded and upserted into the appointment table."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    with Timer() as tm:
        new, stored = _calendar_upsert(t, now, _opt_lit(as_of))
        new = wh.write("calendar_events_batch", new)
        out = wh.write("calendar_events", upkeep.upsert(stored, new, ["event_id"]))
        n = new.count()
    wh.append("pipeline_runs", audit_row(spark, "calendar", n, tm.ms, "success" if n else "error",
                                         None if n else "no events"))
    return out


def ingest_route_options(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Landed itineraries replace each refreshed event's option set."""
    t, _ = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    with Timer() as tm:
        new = wh.write("route_options_batch", feeds.load_route_options(t.payloads, _opt_lit(as_of)))
        refreshed = new.select("event_id").distinct()
        out = wh.write("route_options", upkeep.replace_children(t.route_options, new, "event_id", refreshed))
        n = new.count()
    wh.append("pipeline_runs", audit_row(spark, "routes", n, tm.ms, "success" if n else "error",
                                         None if n else "no itineraries"))
    return out


def ingest_route_legs(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Landed itinerary legs replace the stored legs of every refreshed event."""
    t, _ = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    clock = _opt_lit(as_of)
    new_legs = feeds.load_route_legs(t.payloads, clock)
    refreshed = feeds.refreshed_route_events(t.payloads, clock)
    stale_opts = (t.route_options.join(refreshed, on="event_id", how="left_semi").select("option_id")
                  .unionByName(new_legs.select("option_id")).distinct())
    kept = t.route_legs.join(stale_opts, on="option_id", how="left_anti")
    # Only legs of options that exist after the same batch's option refresh remain.
    options = upkeep.replace_children(t.route_options, feeds.load_route_options(t.payloads, clock), "event_id", refreshed)
    legs = kept.unionByName(new_legs.select(*kept.columns)).join(options.select("option_id"), on="option_id",
                                                                    how="left_semi")
    return wh.write("route_legs", legs)


def _upsert_arrivals(wh: Warehouse, t: Tables, clock) -> tuple[DataFrame, DataFrame]:
    """The landed arrivals, and the warehouse's history with them.

    The newest row of every stop and service is kept in a table of its own, so that jobs
    about the present needn't read the history.
    """
    day, keys = utc_date(F.col("fetched_at")), PRIMARY_KEYS["bus_arrivals"]
    new = wh.write("bus_arrivals_batch", feeds.load_bus_arrivals(t.payloads, clock).withColumn("date", day))
    history = wh.upsert_partitioned(
        "bus_arrivals_by_date", new, keys, [F.col("landed_at")],
        SCHEMAS["bus_arrivals"].fieldNames(), seed=t.bus_arrivals.withColumn("date", day))
    columns = SCHEMAS["bus_arrivals"].fieldNames()
    if wh.exists(LATEST_ARRIVALS):
        rows = upkeep.upsert(wh.read(LATEST_ARRIVALS), new, keys, [F.col("landed_at")])
    else:
        rows = history.select(*columns)
    wh.write(LATEST_ARRIVALS, kept_latest(rows, ["bus_stop_code", "service_no"]).select(*columns))
    return new, history


def _kept_arrivals(wh: Warehouse) -> dict[str, DataFrame]:
    """The arrival history and the newest rows that a warehouse keeps, by table name."""
    if not wh.exists(LATEST_ARRIVALS):
        return {}
    history = wh.spark.read.schema(SCHEMAS["bus_arrivals"]).parquet(f"{wh.root}/bus_arrivals_by_date/live")
    return {"bus_arrivals": history, LATEST_ARRIVALS: wh.read(LATEST_ARRIVALS)}


def ingest_bus_arrivals(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Landed arrival polls upserted into the arrival history, one row per key.

    The warehouse keeps the history by UTC date. It starts from the stored table; after
    that a batch rewrites only the days that it touches.
    """
    t, _ = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    with Timer() as tm:
        new, out = _upsert_arrivals(wh, t, _opt_lit(as_of))
        n = new.select("bus_stop_code", "service_no", "fetched_at").distinct().count()
    wh.append("pipeline_runs", audit_row(spark, "bus_arrivals", n, tm.ms, "success"))
    return out.select(*SCHEMAS["bus_arrivals"].fieldNames())


def ingest_train_alerts(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Landed alert polls upserted by alert id, with severity."""
    t, _ = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    with Timer() as tm:
        new = feeds.load_train_alerts(t.payloads, _opt_lit(as_of))
        out = wh.write("train_alerts", upkeep.upsert(t.train_alerts, new, ["alert_id"],
                                                     [F.col("pos"), F.col("fetched_at"), F.col("landed_at")]))
        n = new.select("alert_id").distinct().count()
    wh.append("pipeline_runs", audit_row(spark, "train_alerts", n, tm.ms, "success"))
    return out


def ingest_weather_forecasts(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Landed forecasts upserted on (area, valid_start, fetched_at), keeping every poll."""
    t, _ = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    with Timer() as tm:
        new = feeds.load_weather(t.payloads, _opt_lit(as_of))
        out = wh.write("weather_forecast", upkeep.upsert(t.weather_forecast, new, ["area", "valid_start", "fetched_at"],
                                                         [F.col("landed_at")]))
        n = new.select("area", "valid_start", "fetched_at").distinct().count()
    wh.append("pipeline_runs", audit_row(spark, "weather", n, tm.ms, "success" if n else "error",
                                         None if n else "no items"))
    return out


def clean_stop_catalog(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One clean row per bus stop, written as a table."""
    t, _ = _ctx(spark, root)
    return _wh(spark, warehouse).write("bus_stops_clean", feeds.clean_stop_catalog(t.bus_stops))


def detect_origins(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every user's trip origin from the newest usable position fix."""
    t, now = _ctx(spark, root, as_of)
    return feeds.detect_origins(t.users, t.payloads, now)


def daily_steps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Steps per user and local day from landed wearable samples."""
    t, now = _ctx(spark, root, as_of)
    return feeds.daily_steps(t.payloads, now)


# ---------------------------------------------------------------- places


def address_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every address text expanded into its ordered search terms."""
    t, _ = _ctx(spark, root)
    texts = places.user_addresses(t.users).unionByName(
        t.calendar_events.select(F.col("location_raw").alias("address")))
    return places.address_candidates(texts.filter(F.col("address").isNotNull()).distinct())


def geocode_addresses(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each home and work address resolved from landed geocoder responses."""
    t, now = _ctx(spark, root, as_of)
    return places.geocode(places.user_addresses(t.users), feeds.geocode_answers(t.payloads, now))


def assign_weather_areas(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each appointment's nearest forecast area."""
    t, now = _ctx(spark, root, as_of)
    return places.assign_weather_areas(t.calendar_events, feeds.weather_areas(t.payloads, now))


def next_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each user's next usable appointment."""
    t, now = _ctx(spark, root, as_of)
    return places.next_events(t.calendar_events, now)


def _origins(t: Tables, now) -> DataFrame:
    return feeds.detect_origins(t.users, t.payloads, now)


def default_destinations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Default commute for users without a usable upcoming appointment."""
    t, now = _ctx(spark, root, as_of)
    resolved = places.geocode(places.user_addresses(t.users), feeds.geocode_answers(t.payloads, now))
    return places.default_destinations(t.users, places.next_events(t.calendar_events, now), resolved,
                                       _origins(t, now), as_of)


def purge_stale_events(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Remove future appointments other than each user's active one, with their options and legs."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    stale = wh.write("stale_events", places.stale_events(t.calendar_events, places.next_events(t.calendar_events, now), now))
    counts = places.purge_counts(stale, t.route_options, t.route_legs)
    out = wh.write("purge_report", counts)
    wh.write("calendar_events", t.calendar_events.join(stale.select("event_id"), on="event_id", how="left_anti"))
    options = wh.write("route_options", t.route_options.join(stale.select("event_id"), on="event_id", how="left_anti"))
    wh.write("route_legs", t.route_legs.join(options.select("option_id"), on="option_id", how="left_semi"))
    return out


def destination_shifts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Appointments whose destination moved more than 50 m in the newly landed calendar batch."""
    t, now = _ctx(spark, root, as_of)
    new, stored = _calendar_upsert(t, now, _opt_lit(as_of))
    return places.destination_shifts(stored, new)


def _points(t: Tables, now) -> DataFrame:
    return _origins(t, now).select("user_id", F.col("origin_lat").alias("p_lat"), F.col("origin_lng").alias("p_lng"))


def _stops(t: Tables) -> DataFrame:
    return places.searchable_stops(feeds.clean_stop_catalog(t.bus_stops))


def nearest_stops(spark: SparkSession, root: str, as_of=None, k: int = 5) -> DataFrame:
    """The five nearest bus stops to every user's origin."""
    t, now = _ctx(spark, root, as_of)
    return places.nearest_stops(_points(t, now), _stops(t), k)


def first_live_stop(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per user, the nearest candidate stop whose arrival service answered."""
    t, now = _ctx(spark, root, as_of)
    cand = places.nearest_stops(_points(t, now), _stops(t), 5)
    p = t.payloads.filter((F.col("feed") == "bus_arrivals") & (F.col("fetched_at") <= now))
    resp = feeds.newest(p.select("user_id", F.col("request_key").alias("bus_stop_code"), "fetched_at", "landed_at",
                                 "http_status"), ["user_id", "bus_stop_code"])
    return places.first_live_stop(cand, resp.select("user_id", "bus_stop_code", "http_status"))


def match_stop_names(spark: SparkSession, root: str) -> DataFrame:
    """Stop names of bus legs matched to catalogue stop codes."""
    t, _ = _ctx(spark, root)
    return places.match_stop_names(t.route_legs.filter(F.col("mode") == "BUS"), t.bus_stops)


def walk_alternatives(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Walking offered instead of the recommended route."""
    t, now = _ctx(spark, root, as_of)
    return places.walk_alternatives(_best(t, now), t.calendar_events, _origins(t, now), itinerary.route_modes(t.route_legs))


def fitness_context(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Today's step progress and recovery band for every offered walk."""
    t, now = _ctx(spark, root, as_of)
    walks = places.walk_alternatives(_best(t, now), t.calendar_events, _origins(t, now),
                                     itinerary.route_modes(t.route_legs))
    today = local_date(now)
    steps = feeds.daily_steps(t.payloads, now).filter(F.col("day") == today)
    rec = feeds.recovery_scores(t.payloads, today, now)
    return places.fitness_context(walks, steps, rec)


# ---------------------------------------------------------------- outcomes


def asof_bus_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per prediction with a boarding stop, the last snapshot at or before the appointment start."""
    t, _ = _ctx(spark, root)
    return outcomes.asof_bus_snapshots(outcomes.boarding_trips(t.predictions, t.calendar_events), t.bus_arrivals)


def nearest_bus_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per prediction with a boarding stop, the snapshot nearest in time to the start."""
    t, _ = _ctx(spark, root)
    return outcomes.nearest_bus_snapshots(outcomes.boarding_trips(t.predictions, t.calendar_events), t.bus_arrivals)


def disruptions_during_trip(spark: SparkSession, root: str) -> DataFrame:
    """Heavy alerts on each rail trip's line during the trip."""
    t, _ = _ctx(spark, root)
    trips = outcomes.rail_trips(t.predictions, t.calendar_events, t.route_options, t.route_legs)
    return outcomes.disruptions_during_trip(trips, t.train_alerts)


def backfill_crowds(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Missing crowd levels of past trips filled from the nearest snapshot; predictions rewritten."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    out = wh.write("crowd_backfill", outcomes.backfill_crowds(t.predictions, t.calendar_events, t.bus_arrivals, now))
    wh.write("predictions", upkeep.merge_columns(t.predictions, out.select("prediction_id", "actual_crowd"),
                                                 ["prediction_id"], ["actual_crowd"], insert=False))
    return out


def backfill_durations(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Missing actual minutes of past appointments filled by first transit mode; predictions rewritten."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    out = wh.write("duration_backfill", outcomes.backfill_durations(
        t.predictions, t.calendar_events, t.route_options, t.route_legs, t.bus_arrivals, t.train_alerts, t.alighting_polls, now))
    wh.write("predictions", upkeep.merge_columns(t.predictions, out.select("prediction_id", "actual_min"),
                                                 ["prediction_id"], ["actual_min"], insert=False))
    return out


def evaluate_predictions(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Seven-day error and crowd accuracy; stamps mae_7day on the window rows and audits the run."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    with Timer() as tm:
        result = wh.write("evaluation", outcomes.evaluate(t.predictions, now))
        rows = result.collect()
    if rows:
        mae = rows[0]["mae"]
        stamp = outcomes.evaluation_window(t.predictions, now).select("prediction_id", F.lit(mae).alias("mae_7day"))
        wh.write("predictions", upkeep.merge_columns(t.predictions, stamp, ["prediction_id"], ["mae_7day"], insert=False))
        wh.append("pipeline_runs", audit_row(spark, "model_evaluate", rows[0]["n_labelled"], tm.ms, "success",
                                             f"mae={mae:.2f}"))
    else:
        wh.append("pipeline_runs", audit_row(spark, "model_evaluate", 0, tm.ms, "skipped", "fewer than 7 labelled rows"))
    return result


def event_predictions(spark: SparkSession, root: str, event_id: str | None = None,
                      prediction_id: str | None = None) -> DataFrame:
    """Predicted and actual outcomes per option, ordered by planned duration."""
    t, _ = _ctx(spark, root)
    return outcomes.event_predictions(t.predictions, t.route_options, event_id, prediction_id)


# ---------------------------------------------------------------- models


def _scoring_inputs(t: Tables, now) -> DataFrame:
    if t.given(SCORING_INPUTS) is not None:
        return t.given(SCORING_INPUTS)
    names = places.match_stop_names(t.route_legs.filter(F.col("mode") == "BUS"), t.bus_stops)
    wx = ranking.latest_weather_by_event(t.calendar_events, t.weather_forecast, now)
    return mlf.scoring_inputs(t.route_options, t.calendar_events, t.route_legs, _by_service(t, now), names, wx, now)


def scoring_inputs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Model inputs for every option of every future appointment."""
    t, now = _ctx(spark, root, as_of)
    return _scoring_inputs(t, now).drop("start_time")


def duration_features(spark: SparkSession, root: str, as_of=None, week_start: str = "monday") -> DataFrame:
    """The eleven ordered journey-time features per scored option."""
    t, now = _ctx(spark, root, as_of)
    return mlf.duration_features(_scoring_inputs(t, now), week_start)


def _leave_times(t: Tables, now) -> DataFrame:
    if t.given(LEAVE_TIMES) is not None:
        return t.given(LEAVE_TIMES)
    return _recommendation_rows(t, now).select("event_id", "leave_by")


def _crowd_features(t: Tables, now, week_start: str = "monday") -> DataFrame:
    return mlf.crowd_features(_scoring_inputs(t, now), _leave_times(t, now), week_start)


def crowd_features(spark: SparkSession, root: str, as_of=None, week_start: str = "monday") -> DataFrame:
    """The ten ordered crowd features per scored option."""
    t, now = _ctx(spark, root, as_of)
    return _crowd_features(t, now, week_start)


def duration_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled journey-time rows with features as of each appointment start."""
    t, _ = _ctx(spark, root)
    return mlf.duration_training_set(t.predictions, t.calendar_events, t.route_options, t.bus_arrivals, t.weather_forecast)


def crowd_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled crowd rows with their crowd features."""
    t, _ = _ctx(spark, root)
    return mlf.crowd_training_set(t.predictions, t.calendar_events, t.route_options, t.bus_arrivals, t.weather_forecast)


def cold_start_durations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rule-based journey-time labels for unlabelled trips."""
    t, now = _ctx(spark, root, as_of)
    return mlf.cold_start_durations(mlf.duration_features(_scoring_inputs(t, now)))


def cold_start_crowds(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stand-in crowd labels drawn from rule-chosen priors."""
    t, now = _ctx(spark, root, as_of)
    return mlf.cold_start_crowds(_crowd_features(t, now))


def _blend(t: Tables, now, n: int = 500) -> DataFrame:
    observed = mlf.duration_training_set(t.predictions, t.calendar_events, t.route_options, t.bus_arrivals,
                                         t.weather_forecast, t.given(LABELLED_SNAPSHOTS))
    feats = mlf.duration_features(_scoring_inputs(t, now))
    return mlf.blend_training_rows(observed, feats, mlf.cold_start_durations(feats), n)


def blend_training_rows(spark: SparkSession, root: str, as_of=None, n: int = 500) -> DataFrame:
    """Observed journey-time rows plus a fixed number of cold-start rows."""
    t, now = _ctx(spark, root, as_of)
    return _blend(t, now, n)


def _crowd_rows(t: Tables, now, n: int = 500) -> DataFrame:
    observed = mlf.crowd_training_set(t.predictions, t.calendar_events, t.route_options, t.bus_arrivals,
                                      t.weather_forecast, t.given(LABELLED_SNAPSHOTS))
    feats = _crowd_features(t, now)
    cold = (mlf.cold_start_crowds(feats).join(feats.select("option_id", "features"), on="option_id")
            .withColumn("_h", F.xxhash64("option_id", F.lit(43))).orderBy("_h", "option_id").limit(n)
            .select(F.col("option_id").alias("prediction_id"), "features", F.col("label").cast("double").alias("label")))
    return observed.unionByName(cold)


def _model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or work_dir(spark, "models")


def _written(wh: Warehouse, t: Tables, **frames: DataFrame) -> Tables:
    """The tables with some look-ups written once, so that later steps read them instead of the feeds."""
    return t.replaced(**{name: wh.write(name, df) for name, df in frames.items()})


def _for_learning(wh: Warehouse, t: Tables, now) -> Tables:
    """The tables with everything that both models look up in the feeds."""
    t = _written(wh, t, **{NEWEST_BY_SERVICE: _by_service(t, now)})
    return _written(wh, t, **{
        SCORING_INPUTS: _scoring_inputs(t, now), LEAVE_TIMES: _leave_times(t, now),
        LABELLED_SNAPSHOTS: mlf.labelled_snapshots(t.predictions, t.calendar_events, t.bus_arrivals)})


def _train_durations(wh: Warehouse, t: Tables, now, model_dir: str) -> tuple[models.PipelineModel, DataFrame]:
    rows = wh.write("duration_training_rows", _blend(t, now))
    model = models.fit_duration_model(rows)
    models.save(model, f"{model_dir}/{models.DURATION_MODEL}")
    return model, rows


def _train_crowds(wh: Warehouse, t: Tables, now, model_dir: str) -> tuple[models.PipelineModel, DataFrame]:
    rows = wh.write("crowd_training_rows", _crowd_rows(t, now))
    model = models.fit_crowd_model(rows)
    models.save(model, f"{model_dir}/{models.CROWD_MODEL}")
    return model, rows


def _train_both(spark: SparkSession, t: Tables, now) -> str:
    """Both models trained on the same look-ups and saved into a fresh folder, which is returned."""
    d = _model_dir(spark, None)
    wh = Warehouse(spark, d)
    t = _for_learning(wh, t, now)
    _train_durations(wh, t, now, d)
    _train_crowds(wh, t, now, d)
    return d


def train_duration_model(spark: SparkSession, root: str, as_of=None, model_dir: str | None = None) -> DataFrame:
    """Fit and save the journey-time forest; report normalised feature importances."""
    t, now = _ctx(spark, root, as_of)
    d = _model_dir(spark, model_dir)
    wh = Warehouse(spark, d)
    t = _written(wh, t, **{SCORING_INPUTS: _scoring_inputs(t, now)})
    return models.feature_importances(spark, _train_durations(wh, t, now, d)[0])


def train_crowd_model(spark: SparkSession, root: str, as_of=None, model_dir: str | None = None) -> DataFrame:
    """Fit and save the crowd forest; report training rows and recall per class."""
    t, now = _ctx(spark, root, as_of)
    d = _model_dir(spark, model_dir)
    wh = Warehouse(spark, d)
    t = _written(wh, t, **{SCORING_INPUTS: _scoring_inputs(t, now), LEAVE_TIMES: _leave_times(t, now)})
    return models.crowd_training_report(*_train_crowds(wh, t, now, d))


def _models_exist(spark: SparkSession, d: str) -> bool:
    wh = Warehouse(spark, d)
    fs, P = wh._fs, wh._Path
    return all(fs.exists(P(f"{d}/{m}/metadata")) for m in (models.DURATION_MODEL, models.CROWD_MODEL))


def _score(spark: SparkSession, t: Tables, now, d: str, recs: DataFrame | None = None) -> DataFrame:
    inputs = _scoring_inputs(t, now)
    dur = models.predict_minutes(models.load(f"{d}/{models.DURATION_MODEL}"), mlf.duration_features(inputs))
    recs = _leave_times(t, now) if recs is None else recs.select("event_id", "leave_by")
    crowd = models.predict_crowd(models.load(f"{d}/{models.CROWD_MODEL}"), mlf.crowd_features(inputs, recs))
    base = inputs.select("option_id", "event_id", "boarding_stop_code", "alighting_stop_code", "transit_service_no")
    j = base.join(dur, on="option_id").join(crowd, on="option_id")
    return j.select(F.concat("option_id", F.lit("_pred")).alias("prediction_id"), "event_id", "option_id", "predicted_min",
                    "predicted_crowd", F.lit(models.MODEL_VERSION).alias("model_version"), now.alias("predicted_at"),
                    "boarding_stop_code", "alighting_stop_code", "transit_service_no")


PREDICT_COLUMNS = ["event_id", "option_id", "predicted_min", "predicted_crowd", "model_version", "predicted_at",
                   "boarding_stop_code", "alighting_stop_code", "transit_service_no"]


def predict_journeys(spark: SparkSession, root: str, as_of=None, model_dir: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Score future options with the saved models and merge them into predictions, keeping actuals.

    With no ``model_dir`` the two models are first trained into a fresh folder.
    Nothing is scored when either saved model is missing.
    """
    t, now = _ctx(spark, root, as_of)
    if model_dir is None:
        model_dir = _train_both(spark, t, now)
    wh = _wh(spark, warehouse)
    if not _models_exist(spark, model_dir):
        wh.append("pipeline_runs", audit_row(spark, "model_predict", 0, 0, "skipped", "models missing"))
        return spark.createDataFrame([], "prediction_id string, event_id string, option_id string, predicted_min int, "
                                         "predicted_crowd string, model_version string, predicted_at timestamp, "
                                         "boarding_stop_code string, alighting_stop_code string, transit_service_no string")
    with Timer() as tm:
        scored = wh.write("scored", _score(spark, t, now, model_dir))
        wh.write("predictions", upkeep.merge_columns(t.predictions, scored, ["prediction_id"], PREDICT_COLUMNS, insert=True))
        n = scored.count()
    wh.append("pipeline_runs", audit_row(spark, "model_predict", n, tm.ms, "success"))
    return scored


# ---------------------------------------------------------------- table upkeep


FEED_SOURCES = ["calendar", "routes", "bus_arrivals", "train_alerts", "weather"]


def _feed_counts(t: Tables, now, clock) -> dict:
    """Per source, a thunk counting the new rows its ingest job derives from the batch."""
    return {
        "calendar": lambda: _calendar_upsert(t, now, clock)[0].count(),
        "routes": lambda: feeds.load_route_options(t.payloads, clock).count(),
        "bus_arrivals": lambda: feeds.load_bus_arrivals(t.payloads, clock).select(
            "bus_stop_code", "service_no", "fetched_at").distinct().count(),
        "train_alerts": lambda: feeds.load_train_alerts(t.payloads, clock).select("alert_id").distinct().count(),
        "weather": lambda: feeds.load_weather(t.payloads, clock).select("area", "valid_start", "fetched_at").distinct().count(),
    }


EMPTY_MESSAGES = {"calendar": "no events", "routes": "no itineraries", "weather": "no items"}


def _audited(spark: SparkSession, source: str, work) -> DataFrame:
    """The audit row of one stage; ``work`` does it and returns its number of rows.

    An error is recorded, so that the next stage still runs. Feeds that always carry
    something are in error when they bring no rows.
    """
    with Timer() as tm:
        try:
            n, problem = int(work()), None
        except Exception as exc:
            n, problem = 0, f"{type(exc).__name__}: {exc}"
    if problem is None and n == 0:
        problem = EMPTY_MESSAGES.get(source)
    return audit_row(spark, source, n, tm.ms, "error" if problem else "success", problem)


def audit_feed_runs(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """One audit row per feed for the batch fetched by ``as_of``; a failing feed does not stop the others."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    rows = [_audited(spark, source, count) for source, count in _feed_counts(t, now, ts_lit(as_of)).items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = wh.write("audit_batch", out)
    wh.append("pipeline_runs", out)
    return out


def archive_landed_feeds(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Archive payloads by feed and UTC date, twice, and count what the archive holds per feed and date.

    Rerunning a batch rewrites only that batch's own partitions, so the second
    write leaves the archive unchanged.
    """
    t, _ = _ctx(spark, root)
    path = archive or work_dir(spark, "archive")
    archive_feed(t.payloads, path)
    archive_feed(t.payloads, path)
    return archived(spark, path).groupBy("feed", "date").agg(F.count("*").alias("rows"))


def archived(spark: SparkSession, path: str) -> DataFrame:
    """The payloads of an archive, with the UTC ``date`` and the ``batch`` they are stored under."""
    schema = T.StructType(SCHEMAS["payloads"].fields + [
        T.StructField("date", T.DateType()), T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def not_archived(payloads: DataFrame, path: str) -> DataFrame:
    """Payloads that the archive doesn't hold yet.

    A payload that was landed several times stays as often in the archive. Only the
    archive's days that the payloads belong to are read.
    """
    try:
        stored = archived(payloads.sparkSession, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return payloads
    days = [r[0] for r in payloads.select(utc_date(F.col("fetched_at"))).distinct().collect()]
    stored = stored.filter(F.col("date").isNull() | F.col("date").isin(days))
    columns = payloads.columns
    both = payloads.withColumn("_more", F.lit(1)).unionByName(stored.select(*columns, F.lit(-1).alias("_more")))
    # Whole bodies are compared, so equal payloads meet in a fixed number of parts before they are counted.
    both = both.repartition(int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
    more = both.groupBy(*columns).agg(F.sum("_more").alias("_more")).filter("_more > 0")
    return more.select(*columns, F.explode(F.sequence(F.lit(1), "_more"))).select(*columns)


def archive_feed(payloads: DataFrame, path: str, batch_id: str | None = None) -> None:
    """Write the payloads that are new to the archive under ``feed=/date=/batch=``.

    A rerun adds nothing, and a later run over a grown landing table adds what has landed since.
    """
    payloads = not_archived(payloads, path)
    if batch_id is None:
        r = payloads.agg(F.count("*").alias("n"), F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"),
                         F.sum(F.xxhash64(*payloads.columns).bitwiseAND(F.lit(0xFFFFFFF))).alias("h")).collect()[0]
        digest = hashlib.sha1(f"{r['n']}|{r['lo']}|{r['hi']}|{r['h']}".encode()).hexdigest()[:16]
        batch_id = f"{r['n']}-{digest}"
    (payloads.withColumn("date", utc_date(F.col("fetched_at"))).withColumn("batch", F.lit(batch_id))
     .hint("rebalance", "feed", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "date", "batch")
     .parquet(path))


def recent_runs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest audit rows with a health flag."""
    t, _ = _ctx(spark, root)
    r = t.pipeline_runs
    top = r.orderBy(F.col("ran_at").desc_nulls_last(), F.col("run_id").desc()).limit(k)
    w = Window.orderBy(F.col("ran_at").desc_nulls_last(), F.col("run_id").desc())
    # The window runs over the k rows left after the limit.
    return top.withColumn("pos", F.row_number().over(w)).select(
        "pos", "run_id", "source", "status", "rows_upserted", "error_msg", "ran_at",
        F.coalesce(F.col("status").isin("ok", "success"), F.lit(False)).alias("healthy"))


REFERENCES = [
    ("calendar_events", "user_id", "users", "user_id"),
    ("route_options", "event_id", "calendar_events", "event_id"),
    ("route_legs", "option_id", "route_options", "option_id"),
    ("predictions", "event_id", "calendar_events", "event_id"),
    ("predictions", "option_id", "route_options", "option_id"),
]


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or duplicate primary keys and dangling references across the stored tables."""
    t, _ = _ctx(spark, root)
    keys = {k: v for k, v in PRIMARY_KEYS.items() if k != "recommendations"}
    tables = {name: getattr(t, name) for name in keys}
    return upkeep.key_violations(tables, keys, REFERENCES)


# Columns whose missing values default to the time of the run.
DEFAULT_TIMESTAMPS = {"calendar_events": "ingested_at", "predictions": "predicted_at", "pipeline_runs": "ran_at"}
# Stored tables and the schema each is brought to; the old ones were written by an earlier version.
CONFORMED = {name: name for name in (
    "calendar_events", "route_options", "route_legs", "weather_forecast", "bus_arrivals", "train_alerts", "predictions",
    "pipeline_runs")} | {"calendar_events_old": "calendar_events", "predictions_old": "predictions"}


def conform_schemas(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Stored tables rewritten in the current schemas, and what that did to every column.

    Missing columns are added, others cast, and missing timestamps filled with ``as_of``.
    Values that the current type can't express become null and are counted as rejected.
    """
    ensure_utc(spark)
    wh, reports = _wh(spark, warehouse), []
    for name, current in CONFORMED.items():
        stored = spark.read.parquet(table_path(root, name))
        defaults = {DEFAULT_TIMESTAMPS[current]: ts_lit(as_of)} if current in DEFAULT_TIMESTAMPS else {}
        wh.write(name, upkeep.conform_schema(stored, SCHEMAS[current], defaults))
        reports.append(upkeep.conformance(stored, SCHEMAS[current], defaults).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def quarantine_payloads(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Landed payloads checked before ingest: how many of each feed and day are usable, and why others aren't.

    Failed and unreadable answers go unchanged, with their verdict, to the warehouse's
    ``quarantined_payloads``.
    """
    t, _ = _ctx(spark, root)
    checked = t.payloads.withColumn("verdict", feeds.payload_verdict())
    _wh(spark, warehouse).write("quarantined_payloads", checked.filter(F.col("verdict").isin("http_error", "unreadable")))
    return feeds.verdict_counts(checked)


# ---------------------------------------------------------------- end-to-end runs


def _kept_sightings(wh: Warehouse, t: Tables, now, answered: DataFrame | None = None) -> outcomes.Sightings:
    """What the arrival history says about past trips without an outcome, written once for all backfills.

    With ``answered``, only trips to these appointments are looked up.
    """
    trips = outcomes.without_outcome(t.predictions, t.calendar_events, now)
    if answered is not None:
        trips = trips.join(answered, "event_id", "left_semi")
    found = outcomes.sightings(trips, t.bus_arrivals, now)
    return outcomes.Sightings(*[wh.write(f"sightings_{name}", df) for name, df in found._asdict().items()])


def _learn(spark: SparkSession, t: Tables, now, as_of, wh: Warehouse, model_dir: str) -> list[tuple]:
    """Train, score, backfill and evaluate in that order, each step reading the previous one's table."""
    stages = []
    with Timer() as tm:
        t = _for_learning(wh, t, now)
        rows = _train_durations(wh, t, now, model_dir)[1]
        crows = _train_crowds(wh, t, now, model_dir)[1]
    stages.append(("train", rows.count() + crows.count(), tm.ms))
    with Timer() as tm:
        scored = wh.write("scored", _score(spark, t, now, model_dir))
        preds = wh.write("predictions", upkeep.merge_columns(t.predictions, scored, ["prediction_id"], PREDICT_COLUMNS))
    stages.append(("predict", scored.count(), tm.ms))
    t = t.replaced(predictions=preds)
    with Timer() as tm:
        seen = _kept_sightings(wh, t, now)
        bd = wh.write("duration_backfill", outcomes.backfill_durations(
            t.predictions, t.calendar_events, t.route_options, t.route_legs, t.bus_arrivals, t.train_alerts, t.alighting_polls, now,
            seen=seen))
        preds = wh.write("predictions", upkeep.merge_columns(t.predictions, bd.select("prediction_id", "actual_min"),
                                                             ["prediction_id"], ["actual_min"], insert=False))
        t = t.replaced(predictions=preds)
        bc = wh.write("crowd_backfill", outcomes.backfill_crowds(t.predictions, t.calendar_events, t.bus_arrivals, now, seen))
        preds = wh.write("predictions", upkeep.merge_columns(t.predictions, bc.select("prediction_id", "actual_crowd"),
                                                             ["prediction_id"], ["actual_crowd"], insert=False))
        t = t.replaced(predictions=preds)
    stages.append(("backfill", bd.filter("filled").count() + bc.filter("filled").count(), tm.ms))
    with Timer() as tm:
        ev = outcomes.evaluate(t.predictions, now).collect()
        if ev:
            stamp = outcomes.evaluation_window(t.predictions, now).select("prediction_id", F.lit(ev[0]["mae"]).alias("mae_7day"))
            wh.write("predictions", upkeep.merge_columns(t.predictions, stamp, ["prediction_id"], ["mae_7day"], insert=False))
    stages.append(("evaluate", ev[0]["n_labelled"] if ev else 0, tm.ms))
    for name, n, ms in stages:
        wh.append("pipeline_runs", audit_row(spark, f"model_{name}", n, ms, "success"))
    return stages


def learn_cycle(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Train both models, score future options, backfill outcomes and evaluate; one row per stage."""
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    stages = _learn(spark, t, now, as_of, wh, f"{wh.root}/models")
    return spark.createDataFrame([(i + 1, n, r, ms) for i, (n, r, ms) in enumerate(stages)],
                                 "step int, stage string, rows long, duration_ms long")


def commute_batch_run(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The scheduled batch: ingest every feed, purge stale appointments, recommend, then learn.

    Each stage writes its tables to the warehouse and the next stage reads
    them back, so a lost executor recomputes at most one stage.  Returns the
    audit rows of the run.
    """
    t, now = _ctx(spark, root, as_of)
    wh = _wh(spark, warehouse)
    clock = ts_lit(as_of)
    stage = []

    def run(source, fn):
        stage.append(_audited(spark, source, fn))

    def current(name, otherwise):
        """A table as the run left it, or as it was stored when no stage has written it."""
        return wh.read(name) if wh.exists(name) else otherwise

    def calendar():
        new, stored = _calendar_upsert(t, now, clock)
        new = wh.write("calendar_events_batch", new)
        wh.write("calendar_events", upkeep.upsert(stored, new, ["event_id"]))
        return new.count()

    run("calendar", calendar)
    t0 = t.replaced(calendar_events=current("calendar_events", t.calendar_events))

    def default_commutes():
        resolved = places.geocode(places.user_addresses(t0.users), feeds.geocode_answers(t0.payloads, now))
        trips = places.default_destinations(t0.users, places.next_events(t0.calendar_events, now), resolved,
                                            _origins(t0, now), as_of)
        areas = places.assign_weather_areas(trips, feeds.weather_areas(t0.payloads, now))
        trips = trips.join(areas.select("event_id", "nearest_weather_area"), "event_id", "left")
        new = wh.write("default_commutes", trips.withColumn("ingested_at", now))
        wh.write("calendar_events", upkeep.upsert(t0.calendar_events, new, ["event_id"]))
        return new.count()

    run("default_commutes", default_commutes)
    t1 = t.replaced(calendar_events=current("calendar_events", t.calendar_events))

    def routes():
        new = feeds.load_route_options(t1.payloads, clock)
        refreshed = feeds.refreshed_route_events(t1.payloads, clock)
        opts = wh.write("route_options", upkeep.replace_children(t1.route_options, new, "event_id", refreshed))
        new_legs = feeds.load_route_legs(t1.payloads, clock)
        stale = (t1.route_options.join(refreshed, on="event_id", how="left_semi").select("option_id")
                 .unionByName(new_legs.select("option_id")).distinct())
        kept = t1.route_legs.join(stale, on="option_id", how="left_anti")
        wh.write("route_legs", kept.unionByName(new_legs.select(*kept.columns)).join(
            opts.select("option_id"), on="option_id", how="left_semi"))
        return new.count()

    def arrivals():
        return _upsert_arrivals(wh, t1, clock)[0].count()

    def alerts():
        new = feeds.load_train_alerts(t1.payloads, clock)
        wh.write("train_alerts", upkeep.upsert(t1.train_alerts, new, ["alert_id"],
                                               [F.col("pos"), F.col("fetched_at"), F.col("landed_at")]))
        return new.count()

    def weather():
        new = wh.write("weather_batch", feeds.load_weather(t1.payloads, clock)
                       .withColumn("date", utc_date(F.col("fetched_at"))))
        wh.upsert_partitioned("weather_forecast_by_date", new, ["area", "valid_start", "fetched_at"],
                              [F.col("landed_at")], SCHEMAS["weather_forecast"].fieldNames(),
                              seed=t1.weather_forecast.withColumn("date", utc_date(F.col("fetched_at"))))
        return new.count()

    for source, fn in [("routes", routes), ("bus_arrivals", arrivals), ("train_alerts", alerts), ("weather", weather)]:
        run(source, fn)
    fresh = {n: wh.read(n) for n in ["route_options", "route_legs", "train_alerts"] if wh.exists(n)}
    live = f"{wh.root}/weather_forecast_by_date/live"
    if wh._fs.exists(wh._Path(f"{live}/_SUCCESS")):
        fresh["weather_forecast"] = spark.read.schema(SCHEMAS["weather_forecast"]).parquet(live)
    t2 = t1.replaced(**fresh, **_kept_arrivals(wh))

    def purge():
        stale = wh.write("stale_events", places.stale_events(t2.calendar_events, places.next_events(t2.calendar_events, now), now))
        wh.write("calendar_events", t2.calendar_events.join(stale, on="event_id", how="left_anti"))
        op = wh.write("route_options", t2.route_options.join(stale, on="event_id", how="left_anti"))
        wh.write("route_legs", t2.route_legs.join(op.select("option_id"), on="option_id", how="left_semi"))
        return stale.count()

    run("purge", purge)
    t3 = t2.replaced(**{n: current(n, getattr(t2, n)) for n in ("calendar_events", "route_options", "route_legs")})

    def recommend_stage():
        rows = wh.write("recommendations_batch", _recommendation_rows(t3, now))
        wh.write("recommendations", upkeep.upsert(wh.read("recommendations"), rows, ["event_id"]))
        return rows.count()

    run("transform", recommend_stage)

    def learn():
        return sum(n for _, n, _ in _learn(spark, t3, now, as_of, wh, f"{wh.root}/models"))

    run("model", learn)
    out = stage[0]
    for r in stage[1:]:
        out = out.unionByName(r)
    out = wh.write("batch_audit", out)
    wh.append("pipeline_runs", out)
    return out


# ---------------------------------------------------------------- streams


def _replay_landings(spark: SparkSession, payloads: DataFrame, purpose: str, run, waves: int = 4) -> str:
    """Land the payload history in waves for a restarted stream; returns the folder of its log.

    The stream takes each wave as it has landed, stops, and is started again from
    its checkpoint for the next; a last run with nothing new must change nothing.
    """
    d = work_dir(spark, purpose)
    landing, log, ckpt = f"{d}/landing", f"{d}/log", f"{d}/checkpoint"
    for w in sfeeds.landing_waves(payloads, waves):
        sfeeds.land(w, landing)
        run(landing, log, ckpt)
    run(landing, log, ckpt)
    return log


def _replay_stream(spark: SparkSession, t: Tables, parse, base: DataFrame, keys, order, log_schema, purpose: str) -> DataFrame:
    """A table kept current by a restarted stream over the payload history."""
    log = _replay_landings(spark, t.payloads, purpose, lambda *folders: sfeeds.stream_feed(spark, *folders, parse))
    return sfeeds.current_table(spark, base, log, keys, order, log_schema)


def stream_bus_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrival table kept current by a checkpointed stream over landed payloads."""
    t, _ = _ctx(spark, root)
    schema = T.StructType(SCHEMAS["bus_arrivals"].fields + [T.StructField("landed_at", T.TimestampType())])
    return _replay_stream(spark, t, lambda df: feeds.load_bus_arrivals(df), t.bus_arrivals,
                          ["bus_stop_code", "service_no", "fetched_at"], [F.col("landed_at")], schema, "stream-arrivals")


def stream_train_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table kept current by a checkpointed stream over landed payloads."""
    t, _ = _ctx(spark, root)
    schema = T.StructType(SCHEMAS["train_alerts"].fields + [T.StructField("landed_at", T.TimestampType()),
                                                            T.StructField("pos", T.IntegerType())])
    return _replay_stream(spark, t, lambda df: feeds.load_train_alerts(df), t.train_alerts, ["alert_id"],
                          [F.col("pos"), F.col("fetched_at"), F.col("landed_at")], schema, "stream-alerts")


def stream_itineraries(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Route options and legs kept current by a checkpointed stream, each option with its legs' number and minutes.

    An answered event has the whole set of its newest answer, in whatever order answers landed.
    """
    t, _ = _ctx(spark, root)
    wh = _wh(spark, warehouse)
    log = _replay_landings(spark, t.payloads.filter(F.col("feed") == "routes"), "stream-itineraries",
                           lambda *folders: sfeeds.stream_itineraries(spark, *folders))
    options, legs = sfeeds.current_itineraries(spark, t.route_options, t.route_legs, log)
    options, legs = wh.write("route_options", options), wh.write("route_legs", legs)
    steps = legs.groupBy("option_id").agg(F.count("*").alias("legs"), F.sum("duration_min").alias("leg_min"))
    return options.join(steps, "option_id", "left").fillna(0, ["legs", "leg_min"])


def event_changes(spark: SparkSession, root: str) -> DataFrame:
    """A change row whenever a tracked user's appointment key appears, changes or disappears."""
    t, _ = _ctx(spark, root)
    return tracking.replay(t.observations, work_dir(spark, "event-changes"), tracking.event_changes_stream)


def stable_events(spark: SparkSession, root: str, checks: int = 5) -> DataFrame:
    """Appointments confirmed on their sixth consecutive check."""
    t, _ = _ctx(spark, root)
    return tracking.replay(t.observations, work_dir(spark, "stable-events"),
                           lambda ticks: tracking.stable_events_stream(ticks, checks))


def trip_phases(spark: SparkSession, root: str, period_days: int = 7) -> DataFrame:
    """Every tracking tick with the user's trip phase and the refresh flag.

    The ticks are replayed through the stateful stream one period (a week by
    default) per micro-batch, so a user's state carries across periods while
    no task holds more than one period of one user's ticks.
    """
    t, _ = _ctx(spark, root)
    return tracking.replay(
        t.observations, work_dir(spark, "trip-phases"),
        lambda ticks: tracking.trip_phases_stream(ticks, watermark=f"{period_days} days"), period_days, close=False)


def _route_marks(options: DataFrame, legs: DataFrame) -> DataFrame:
    """One value per appointment for what its options and legs say, whenever they were fetched."""
    steps = legs.groupBy("option_id").agg(
        F.sort_array(F.collect_list(F.xxhash64(*[c for c in legs.columns if c != "fetched_at"]))).alias("_legs"))
    said = F.xxhash64(*[c for c in options.columns if c != "fetched_at"], "_legs")
    return options.join(steps, "option_id", "left").groupBy("event_id").agg(F.sort_array(F.collect_list(said)).alias("mark"))


def _refresh(spark: SparkSession, t: Tables, batch: DataFrame, now, model_dir: str, state: str, batch_id: int,
             seen: outcomes.Sightings) -> bool:
    """Apply one micro-batch of route and weather payloads to the state that the previous one left.

    The state holds what differs from the stored tables: routes and predictions of refreshed
    appointments, and the newest forecast of each area. Each micro-batch writes its own version
    from the previous version, so a repeated micro-batch gives the same result. Returns
    whether any appointment was recomputed.
    """
    def before(name: str) -> DataFrame:
        if batch_id:
            return spark.read.parquet(f"{state}/{name}/{batch_id - 1}")
        return spark.createDataFrame([], SCHEMAS[name])

    def after(name: str, df: DataFrame) -> DataFrame:
        path = f"{state}/{name}/{batch_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def routes_of(ids: DataFrame, options: DataFrame, legs: DataFrame) -> tuple[DataFrame, DataFrame]:
        stored = t.route_options.join(ids, "event_id", "left_semi").join(options, "event_id", "left_anti")
        newer = options.join(ids, "event_id", "left_semi")
        return stored.unionByName(newer), t.route_legs.join(stored, "option_id", "left_semi").unionByName(
            legs.join(newer, "option_id", "left_semi"))

    old_options, old_legs = before("route_options"), before("route_legs")
    new_options, new_legs = feeds.load_route_options(batch, now), feeds.load_route_legs(batch, now)
    # A payload that landed late does not undo a newer one.
    known = old_options.groupBy("event_id").agg(F.max("fetched_at").alias("_known"))
    new_options = new_options.join(known, "event_id", "left").filter(
        F.col("_known").isNull() | (F.col("fetched_at") >= F.col("_known"))).drop("_known")
    refreshed = after("refreshed", new_options.select("event_id").distinct())
    replaced = old_options.join(refreshed, "event_id", "left_semi")
    options = after("route_options", upkeep.replace_children(old_options, new_options, "event_id", refreshed))
    legs = after("route_legs", old_legs.join(replaced, "option_id", "left_anti").unionByName(
        new_legs.join(options.join(refreshed, "event_id", "left_semi"), "option_id", "left_semi").select(*old_legs.columns)))
    was = _route_marks(*routes_of(refreshed, old_options, old_legs)).withColumnRenamed("mark", "_was")
    by_route = _route_marks(*routes_of(refreshed, options, legs)).join(was, "event_id", "left").filter(
        ~F.col("mark").eqNullSafe(F.col("_was"))).select("event_id", F.lit("routes").alias("cause"))

    forecasts = before("weather_forecast") if batch_id else t.weather_forecast
    old_weather = ranking.latest_forecast_per_area(forecasts, now)
    landed = feeds.load_weather(batch, now).select(*old_weather.columns)
    weather = after("weather_forecast", ranking.latest_forecast_per_area(old_weather.unionByName(landed), now))
    told = old_weather.select("area", "forecast", "is_rainy", F.lit(True).alias("_told"))
    areas = weather.join(told, ["area", "forecast", "is_rainy"], "left_anti").select(F.col("area").alias("nearest_weather_area"))
    by_weather = ranking.future_events(t.calendar_events, now).join(areas, "nearest_weather_area", "left_semi").select(
        "event_id", F.lit("weather").alias("cause"))
    changed = after("changed", by_route.unionByName(by_weather).groupBy("event_id").agg(F.min("cause").alias("cause")))

    old_predictions = before("predictions")
    if changed.isEmpty():
        after("predictions", old_predictions)
        return False
    options, legs = routes_of(changed, options, legs)
    predictions = t.predictions.join(changed, "event_id", "left_semi").join(
        old_predictions, "event_id", "left_anti").unionByName(old_predictions.join(changed, "event_id", "left_semi"))
    t = t.replaced(
        calendar_events=t.calendar_events.join(changed, "event_id", "left_semi"), weather_forecast=weather,
        route_options=after("changed_options", options), route_legs=after("changed_legs", legs))
    routes = _enriched(t, now)
    recs = after("recommendations", recommend.recommendations(
        ranking.best_routes(ranking.with_reason(routes), now, "all"), t.route_legs,
        recommend.rain_walk_warnings(routes, t.route_legs),
        recommend.route_disruptions(t.route_legs, ranking.active_alerts(t.train_alerts, now)), now,
    ).join(changed, "event_id").withColumn("batch_id", F.lit(batch_id)))
    t = t.replaced(**{SCORING_INPUTS: after(SCORING_INPUTS, _scoring_inputs(t, now))})
    scored = after("scored", _score(spark, t, now, model_dir, recs))
    predictions = after("scored_predictions", upkeep.merge_columns(predictions, scored, ["prediction_id"], PREDICT_COLUMNS))
    minutes = outcomes.backfill_durations(
        predictions, t.calendar_events, t.route_options, t.route_legs, t.bus_arrivals, t.train_alerts, t.alighting_polls, now,
        seen=seen)
    crowds = outcomes.backfill_crowds(predictions, t.calendar_events, t.bus_arrivals, now, seen)
    for rows, column in ((minutes, "actual_min"), (crowds, "actual_crowd")):
        predictions = upkeep.merge_columns(
            predictions, rows.select("prediction_id", column), ["prediction_id"], [column], insert=False)
    after("predictions", old_predictions.join(changed, "event_id", "left_anti").unionByName(predictions))
    return True


def live_recommendations(spark: SparkSession, root: str, as_of=None, model_dir: str | None = None,
                         warehouse: str | None = None, waves: int = 4) -> DataFrame:
    """Recommendations, scores and backfills recomputed where routes or weather changed.

    Route and weather payloads fetched by ``as_of`` land in waves, and a stream restarted from
    its checkpoint takes each wave. An appointment is recomputed when its itineraries say
    something new, or when the forecast of its area changed before it started; payloads that
    repeat what is known do nothing. Later waves build on earlier ones. The arrival history
    doesn't change meanwhile, so it is looked through once for all waves. The scores and
    backfilled outcomes go into the warehouse's ``predictions``. With no ``model_dir`` both
    models are trained first.

    Returns every recommendation made, with its micro-batch and cause, how many of the
    appointment's options have a prediction, and how many of those a known outcome.
    """
    t, now = _ctx(spark, root, as_of)
    if model_dir is None:
        model_dir = _train_both(spark, t, now)
    d = work_dir(spark, "live")
    state = f"{d}/state"
    kept = Warehouse(spark, f"{d}/kept")
    t = _written(kept, t, **{NEWEST_BY_SERVICE: _by_service(t, now)})
    seen = _kept_sightings(kept, t, now, t.payloads.filter(F.col("feed") == "routes").select("event_id"))
    done = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        if _refresh(spark, t, batch, now, model_dir, state, batch_id, seen):
            done.append(batch_id)

    wanted = t.payloads.filter(F.col("feed").isin("routes", "weather") & (F.col("fetched_at") <= now))
    for wave in sfeeds.landing_waves(wanted, waves):
        sfeeds.land(wave, f"{d}/landing")
        src = spark.readStream.schema(SCHEMAS["payloads"]).parquet(f"{d}/landing")
        src.writeStream.foreachBatch(sink).option("checkpointLocation", f"{d}/checkpoint").trigger(
            availableNow=True).start().awaitTermination()
    schema = T.StructType(SCHEMAS["recommendations"].fields + [
        T.StructField("cause", T.StringType()), T.StructField("batch_id", T.IntegerType())])
    out = spark.createDataFrame([], schema).withColumns({"n_predicted": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long")})
    for batch_id in done:
        counts = spark.read.parquet(f"{state}/predictions/{batch_id}").groupBy("event_id").agg(
            F.count("predicted_min").alias("n_predicted"), F.count("actual_min").alias("n_known"))
        rows = spark.read.parquet(f"{state}/recommendations/{batch_id}").join(counts, "event_id", "left")
        out = out.unionByName(rows.fillna(0, ["n_predicted", "n_known"]))
    if done:
        fresh = spark.read.parquet(f"{state}/predictions/{done[-1]}")
        kept = t.predictions.join(fresh.select("prediction_id"), "prediction_id", "left_anti")
        _wh(spark, warehouse).write("predictions", kept.unionByName(fresh))
    return out


# ---------------------------------------------------------------- profiles


def service_wait_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Typical first-bus waits and crowding per service and local hour."""
    t, now = _ctx(spark, root, as_of)
    return recommend.service_wait_profile(t.bus_arrivals, now)


def prediction_error_by_mode(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seven-day journey-time error per first transit mode."""
    t, now = _ctx(spark, root, as_of)
    return outcomes.prediction_error_by_mode(t.predictions, t.route_legs, now)
