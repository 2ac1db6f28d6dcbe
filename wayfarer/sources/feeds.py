"""Landed feed payloads parsed into table rows.

``payloads`` holds one fetched response per row: feed, user_id, event_id,
request_key, fetched_at, landed_at, http_status and the JSON ``body``.  Each
loader keeps the answered (HTTP 200), parsable responses fetched by ``as_of``
and flattens them with ``from_json`` + ``posexplode``; bad responses yield
nothing instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geo import FALLBACK_LAT, FALLBACK_LNG, within_bounds
from wayfarer.functions.text import MODE_MAP, RAIN_WORDS, lookup, strip_ws
from wayfarer.functions.timefns import parse_instant, utc_compact

CALENDAR_SCHEMA = "items array<struct<id:string,summary:string,location:string,start:struct<dateTime:string,date:string>>>"
LEG_SCHEMA = ("struct<mode:string,routeId:string,route:string,from:struct<name:string>,to:struct<name:string>,"
              "duration:double,distance:double,intermediateStops:array<string>>")
ROUTES_SCHEMA = (f"plan struct<itineraries:array<struct<duration:double,walkDistance:double,fare:string,"
                 f"legs:array<{LEG_SCHEMA}>>>>")
ARRIVALS_SCHEMA = ("Services array<struct<ServiceNo:string,NextBus:struct<EstimatedArrival:string,Load:string>,"
                   "NextBus2:struct<EstimatedArrival:string>>>")
ALERTS_SCHEMA = "value struct<Status:string,Message:array<struct<Message:string,CreatedDate:string,AffectedLines:string>>>"
WEATHER_SCHEMA = ("area_metadata array<struct<name:string,label_location:struct<latitude:double,longitude:double>>>, "
                  "items array<struct<valid_period:struct<start:string,end:string>,"
                  "forecasts:array<struct<area:string,forecast:string>>>>")
POSITION_SCHEMA = "status string, lat double, lon double"
GEOCODE_SCHEMA = "results array<struct<LATITUDE:string,LONGITUDE:string>>"
STEPS_SCHEMA = "array<struct<steps:string>>"
RECOVERY_SCHEMA = "records array<struct<score:struct<recovery_score:double>>>"


def parsable(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull()


def answered(payloads: DataFrame, feed: str, as_of: Column | None = None, status_ok: bool = True) -> DataFrame:
    """Responses of one feed fetched by ``as_of`` (all when None); 200 and parsable when ``status_ok``."""
    p = payloads.filter(F.col("feed") == feed)
    if as_of is not None:
        p = p.filter(F.col("fetched_at") <= as_of)
    if status_ok:
        p = p.filter((F.col("http_status") == 200) & parsable(F.col("body")))
    return p


#: Where the list that a feed delivers stands in its answers; other feeds have none.
LISTS = {"calendar": "$.items", "weather": "$.items", "geocode": "$.results", "routes": "$.plan.itineraries",
         "bus_arrivals": "$.Services", "recovery": "$.records", "steps": "$"}


def payload_verdict() -> Column:
    """Why a payload can't be used: ``http_error``, ``unreadable`` or ``empty``, else ``accepted``."""
    body = F.col("body")
    # Parsing stops after the first value. Text that can stand both in an array and in an object is one value.
    whole = parsable(F.concat(F.lit("["), body, F.lit("]"))) & parsable(F.concat(F.lit('{"value":'), body, F.lit("}")))
    empty = F.lit(False)
    for feed, path in LISTS.items():
        items = F.try_variant_get(F.try_parse_json(body), path, "array<variant>")
        empty = F.when(F.col("feed") == feed, F.coalesce(F.size(items), F.lit(0)) < 1).otherwise(empty)
    return (F.when(~F.col("http_status").eqNullSafe(200), "http_error").when(~whole, "unreadable")
            .when(empty, "empty").otherwise("accepted"))


def verdict_counts(checked: DataFrame) -> DataFrame:
    """Payloads and travellers per feed, UTC date and verdict.

    Of equal accepted payloads one stays accepted and the others are repeats. Rows are
    compared by a digest, so that long bodies are not shuffled.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("date")
    digest = F.sha2(F.to_json(F.struct(*[c for c in checked.columns if c != "verdict"])), 256)
    usable = F.col("verdict") == "accepted"
    rows = checked.select("feed", day, "user_id", "verdict", F.when(usable, digest).alias("digest")).groupBy(
        "feed", "date", "user_id", "verdict", "digest").agg(F.count("*").alias("n"))
    split = F.when(usable, F.array(
        F.struct(F.lit("accepted").alias("verdict"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("repeat").alias("verdict"), (F.col("n") - 1).alias("n")))
    ).otherwise(F.array(F.struct("verdict", "n")))
    return rows.select("feed", "date", "user_id", F.inline(split)).filter("n > 0").groupBy("feed", "date", "verdict").agg(
        F.sum("n").alias("payloads"), F.count_distinct("user_id").alias("travellers"))


def newest(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per key: newest fetched_at, then newest landed_at (map-side combined)."""
    cols = [c for c in df.columns if c not in keys]
    order = F.struct(F.col("fetched_at"), F.col("landed_at"), *[F.col(c) for c in (extra or [])])
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_n"))
    return g.select(*keys, *[F.col(f"_n.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- calendar


def calendar_items(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Usable calendar items, one per event id (newest fetched_at, then landed_at)."""
    p = answered(payloads, "calendar", as_of)
    j = p.select("user_id", "fetched_at", "landed_at", F.from_json("body", CALENDAR_SCHEMA).alias("j"))
    ex = j.select("user_id", "fetched_at", "landed_at", F.posexplode(F.coalesce(F.col("j.items"), F.array())).alias("pos", "it"))
    rows = ex.select(
        F.concat(F.col("user_id").cast("string"), F.lit(":GCAL_"), F.col("it.id")).alias("event_id"),
        "user_id",
        F.coalesce(F.col("it.summary"), F.lit("Untitled Event")).alias("title"),
        parse_instant(F.col("it.start.dateTime")).alias("start_time"),
        strip_ws(F.col("it.location")).alias("location_raw"),
        "fetched_at", "landed_at", "pos",
    ).filter(F.col("event_id").isNotNull())
    rows = rows.filter(F.col("start_time").isNotNull() & F.col("location_raw").isNotNull() & (F.col("location_raw") != ""))
    return newest(rows, ["event_id"], extra=["pos"]).drop("pos")


# ---------------------------------------------------------------- routes


def _newest_route_payloads(payloads: DataFrame, as_of: Column | None) -> DataFrame:
    p = answered(payloads, "routes", as_of).withColumn("event_id", F.coalesce("event_id", "request_key"))
    p = p.select("event_id", "fetched_at", "landed_at", "body")
    return newest(p, ["event_id"])


def usable_itineraries(payloads: DataFrame) -> DataFrame:
    """Each event's newest answer with at least one itinerary (ties: newest landing, then larger body)."""
    offered = F.size(F.from_json("body", ROUTES_SCHEMA)["plan"]["itineraries"]) > 0
    p = answered(payloads, "routes").filter(F.col("event_id").isNotNull() & offered)
    return newest(p.select("event_id", "fetched_at", "landed_at", "body"), ["event_id"], ["body"])


def route_itineraries(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Itineraries of each event's newest answered route payload: event_id, n, it, fetched_at."""
    p = _newest_route_payloads(payloads, as_of)
    j = p.select("event_id", "fetched_at", F.from_json("body", ROUTES_SCHEMA).alias("j"))
    return j.select("event_id", "fetched_at",
                    F.posexplode(F.coalesce(F.col("j.plan.itineraries"), F.array())).alias("n0", "it")
                    ).withColumn("n", F.col("n0") + 1).drop("n0")


def refreshed_route_events(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Events whose newest answered route payload has at least one itinerary."""
    return route_itineraries(payloads, as_of).select("event_id").distinct()


def load_route_options(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    it = route_itineraries(payloads, as_of)
    legs = F.coalesce(F.col("it.legs"), F.array())
    transit_legs = F.size(F.filter(legs, lambda l: ~F.coalesce(l["mode"] == "WALK", F.lit(False))))
    fare_text = F.regexp_replace(F.col("it.fare"), r"\$", "")
    return it.select(
        F.concat("event_id", F.lit("_ROUTE_"), F.col("n").cast("string")).alias("option_id"),
        "event_id",
        F.coalesce(F.bround(F.col("it.duration") / 60), F.lit(0)).cast("int").alias("total_duration_min"),
        F.coalesce(F.bround(F.col("it.walkDistance")), F.lit(0)).cast("int").alias("walk_distance_m"),
        F.greatest(F.lit(0), transit_legs - 1).cast("int").alias("num_transfers"),
        F.coalesce(F.trim(fare_text).try_cast("decimal(4,2)"), F.lit(0).cast("decimal(4,2)")).alias("fare"),
        "fetched_at",
    )


def load_route_legs(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    it = route_itineraries(payloads, as_of)
    ex = it.select("event_id", "n", "fetched_at", F.posexplode(F.coalesce(F.col("it.legs"), F.array())).alias("j0", "l"))
    raw_mode = F.col("l.mode")
    mode = F.when(raw_mode.isNull(), F.lit("WALK")).otherwise(F.coalesce(lookup(MODE_MAP, raw_mode), raw_mode))
    route_short = F.when(F.col("l.route").startswith("{"), F.get_json_object(F.col("l.route"), "$.shortName"))
    service = (F.when(F.coalesce(F.col("l.routeId"), F.lit("")) != "", F.col("l.routeId"))
               .when(F.coalesce(route_short, F.lit("")) != "", route_short).otherwise(F.lit("")))
    option_id = F.concat("event_id", F.lit("_ROUTE_"), F.col("n").cast("string"))
    stops = F.coalesce(F.size(F.col("l.intermediateStops")), F.lit(0))
    stops = F.when(F.col("l.intermediateStops").isNull(), F.lit(0)).otherwise(stops)
    out = ex.select(
        F.concat(option_id, F.lit("_LEG_"), (F.col("j0") + 1).cast("string")).alias("leg_id"),
        option_id.alias("option_id"),
        (F.col("j0") + 1).cast("int").alias("leg_sequence"),
        mode.alias("mode"),
        service.alias("service_no"),
        F.coalesce(F.col("l.from.name"), F.lit("")).alias("from_name"),
        F.coalesce(F.col("l.to.name"), F.lit("")).alias("to_name"),
        F.coalesce(F.bround(F.col("l.duration") / 60), F.lit(0)).cast("int").alias("duration_min"),
        F.coalesce(F.bround(F.col("l.distance")), F.lit(0)).cast("int").alias("distance_m"),
        F.when(mode == "WALK", F.lit(None)).otherwise(stops + 1).cast("int").alias("num_stops"),
        "fetched_at",
    )
    return out


# ---------------------------------------------------------------- arrivals, alerts, weather


def _eta_minutes(arrival_text: Column, fetched_at: Column) -> Column:
    t = parse_instant(arrival_text)
    mins = F.bround((F.unix_micros(t) - F.unix_micros(fetched_at)) / F.lit(60_000_000.0))
    return F.when(t.isNotNull(), F.greatest(F.lit(0), mins.cast("int")))


def load_bus_arrivals(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per service per answered poll; services without a valid first ETA are dropped.
    Carries landed_at so that upserts can prefer the newest landing."""
    p = answered(payloads, "bus_arrivals", as_of)
    j = p.select(F.col("request_key").alias("bus_stop_code"), "fetched_at", "landed_at",
                 F.explode(F.coalesce(F.from_json("body", ARRIVALS_SCHEMA)["Services"], F.array())).alias("s"))
    out = j.select(
        "bus_stop_code",
        F.coalesce(F.col("s.ServiceNo"), F.lit("")).alias("service_no"),
        _eta_minutes(F.col("s.NextBus.EstimatedArrival"), F.col("fetched_at")).alias("next_bus_mins"),
        _eta_minutes(F.col("s.NextBus2.EstimatedArrival"), F.col("fetched_at")).alias("next_bus2_mins"),
        F.coalesce(F.col("s.NextBus.Load"), F.lit("")).alias("load"),
        "fetched_at", "landed_at",
    )
    return out.filter(F.col("next_bus_mins").isNotNull())


def load_train_alerts(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per message of a disrupted poll (Status present and not 1), with severity.
    Carries pos and landed_at for the winner rule among rows sharing an alert_id."""
    p = answered(payloads, "train_alerts", as_of)
    j = p.select("fetched_at", "landed_at", F.from_json("body", ALERTS_SCHEMA)["value"].alias("v"))
    j = j.filter(F.col("v.Status").isNotNull() & (F.trim(F.col("v.Status")) != "1"))
    ex = j.select("fetched_at", "landed_at", F.posexplode(F.coalesce(F.col("v.Message"), F.array())).alias("pos", "m"))
    msg = F.coalesce(F.col("m.Message"), F.lit(""))
    return ex.select(
        F.concat(F.lit("ALERT_"), utc_compact(F.col("fetched_at")), F.lit("_"),
                 F.coalesce(F.col("m.CreatedDate"), F.lit(""))).alias("alert_id"),
        F.coalesce(F.col("m.AffectedLines"), F.lit("")).alias("affected_line"),
        msg.alias("message"),
        F.when(F.lower(msg).contains("heavy"), F.lit("HEAVY")).otherwise(F.lit("MODERATE")).alias("severity"),
        "fetched_at", "landed_at", "pos",
    )


def _rainy(text: Column) -> Column:
    low = F.lower(text)
    return reduce(lambda a, b: a | b, [low.contains(w) for w in RAIN_WORDS])


def load_weather(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Forecast rows of items[0] of each answered weather poll, with the rain flag."""
    p = answered(payloads, "weather", as_of)
    j = p.select("fetched_at", "landed_at", F.get(F.from_json("body", WEATHER_SCHEMA)["items"], 0).alias("it"))
    ex = j.filter(F.col("it").isNotNull()).select(
        "fetched_at", "landed_at", F.col("it.valid_period").alias("vp"),
        F.explode(F.coalesce(F.col("it.forecasts"), F.array())).alias("f"))
    return ex.select(
        F.col("f.area").alias("area"), F.col("f.forecast").alias("forecast"),
        F.coalesce(_rainy(F.col("f.forecast")), F.lit(False)).alias("is_rainy"),
        parse_instant(F.col("vp.start")).alias("valid_start"), parse_instant(F.col("vp.end")).alias("valid_end"),
        "fetched_at", "landed_at",
    )


def weather_areas(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Area metadata of the newest answered weather poll, in list order (feed_pos from 0)."""
    p = answered(payloads, "weather", as_of).select("feed", "fetched_at", "landed_at", "body")
    top = newest(p, ["feed"])
    j = top.select(F.posexplode(F.coalesce(F.from_json("body", WEATHER_SCHEMA)["area_metadata"], F.array())).alias("feed_pos", "a"))
    return j.select(F.col("a.name").alias("area"), F.col("a.label_location.latitude").alias("area_lat"),
                    F.col("a.label_location.longitude").alias("area_lng"), "feed_pos")


# ---------------------------------------------------------------- positions, geocoder, wearables


def detect_origins(users: DataFrame, payloads: DataFrame, as_of: Column) -> DataFrame:
    """Each user's origin from their newest position fix; the city centre when unusable."""
    p = payloads.filter((F.col("feed") == "position") & (F.col("fetched_at") <= as_of))
    top = newest(p.select("user_id", "fetched_at", "landed_at", "http_status", "body"), ["user_id"])
    fix = top.select("user_id", F.from_json("body", POSITION_SCHEMA).alias("j"), parsable(F.col("body")).alias("_ok"))
    good = F.col("_ok") & (F.col("j.status") == "success") & within_bounds(F.col("j.lat"), F.col("j.lon"))
    good = F.coalesce(good, F.lit(False))
    u = users.select("user_id").join(fix, on="user_id", how="left")
    return u.select(
        "user_id",
        F.when(good, F.col("j.lat")).otherwise(F.lit(FALLBACK_LAT)).alias("origin_lat"),
        F.when(good, F.col("j.lon")).otherwise(F.lit(FALLBACK_LNG)).alias("origin_lng"),
        F.when(good, F.lit("position")).otherwise(F.lit("fallback")).alias("origin_source"),
    )


def geocode_answers(payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per search term, the top hit of its newest answered geocoder response: term, lat, lng."""
    p = payloads.filter((F.col("feed") == "geocode") & (F.col("http_status") == 200) & F.col("request_key").isNotNull())
    if as_of is not None:
        p = p.filter(F.col("fetched_at") <= as_of)
    top = newest(p.select(F.col("request_key").alias("term"), "fetched_at", "landed_at", "body"), ["term"])
    hit = F.get(F.from_json("body", GEOCODE_SCHEMA)["results"], 0)
    return top.select("term", F.trim(hit["LATITUDE"]).try_cast("double").alias("lat"),
                      F.trim(hit["LONGITUDE"]).try_cast("double").alias("lng"))


def daily_steps(payloads: DataFrame, as_of: Column) -> DataFrame:
    """Steps per user and local day from the newest answered sample array of that day."""
    p = answered(payloads, "steps", as_of).filter(F.trim(F.col("body")).startswith("["))
    top = newest(p.select("user_id", "request_key", "fetched_at", "landed_at", "body"), ["user_id", "request_key"])
    arr = F.from_json("body", STEPS_SCHEMA)
    steps = F.aggregate(F.coalesce(arr, F.array()), F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(F.trim(x["steps"]).try_cast("double").cast("long"), F.lit(0).cast("long")))
    return top.select("user_id", F.try_to_date(F.col("request_key")).alias("day"), steps.alias("steps")).filter(
        F.col("day").isNotNull())


def recovery_scores(payloads: DataFrame, day: Column, as_of: Column) -> DataFrame:
    """Per user, records[0].score.recovery_score of the newest recovery payload for ``day``."""
    p = payloads.filter((F.col("feed") == "recovery") & (F.col("fetched_at") <= as_of)
                        & (F.try_to_date(F.col("request_key")) == day))
    top = newest(p.select("user_id", "fetched_at", "landed_at", "body"), ["user_id"])
    rec = F.get(F.from_json("body", RECOVERY_SCHEMA)["records"], 0)
    return top.select("user_id", rec["score"]["recovery_score"].alias("recovery_score"))


# ---------------------------------------------------------------- stop catalogue


def clean_stop_catalog(stops: DataFrame) -> DataFrame:
    """One row per cleaned stop code (text before the first '.'), from its first catalogue row."""
    s = stops.withColumn("_code", F.substring_index(F.col("BusStopCode"), ".", 1))
    g = s.groupBy("_code").agg(F.min_by(F.struct("Description", "Latitude", "Longitude", "catalog_pos"),
                                        F.col("catalog_pos")).alias("_s"))
    return g.select(F.col("_code").alias("BusStopCode"), "_s.Description", "_s.Latitude", "_s.Longitude",
                    "_s.catalog_pos")


def raw_stop_pages(payloads: DataFrame) -> DataFrame:
    """Stop catalogue pages landed as payloads (feed 'bus_stops', request_key = page offset)."""
    p = answered(payloads, "bus_stops")
    j = p.select(F.col("request_key").try_cast("long").alias("offset"),
                 F.posexplode(F.coalesce(F.from_json("body", "value array<struct<BusStopCode:string,Description:string,"
                                                             "Latitude:string,Longitude:string>>")["value"],
                                         F.array())).alias("pos", "s"))
    return j.select(F.col("s.BusStopCode").alias("BusStopCode"), F.col("s.Description").alias("Description"),
                    F.col("s.Latitude").try_cast("double").alias("Latitude"),
                    F.col("s.Longitude").try_cast("double").alias("Longitude"),
                    (F.col("offset") + F.col("pos")).alias("catalog_pos"))
