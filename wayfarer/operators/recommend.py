"""Recommendation operators: live departures, leave-now arrival, warnings,
disruptions, alternatives, the stored recommendation row and the nested document.

Inputs are the per-user best routes (one row per user), the legs (keyed by
option) and two small lookups: the active alerts of a 30-minute slice and the
newest snapshot per bus service (one row per service number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.text import RAIL_HEADWAYS, plain_int
from wayfarer.functions.timefns import add_minutes, local_clock, local_hour
from wayfarer.operators.itinerary import first_leg, route_modes

BUS_GRACE_MIN = 5
LONG_WAIT_MIN = 10


def live_departures(best: DataFrame, legs: DataFrame, by_service: DataFrame, as_of: Column) -> DataFrame:
    """Next two departures of the first non-walk leg of each recommended route."""
    fl = first_leg(legs, "not_walk").select("option_id", "mode", "service_no")
    j = best.select("event_id", "option_id").join(fl, on="option_id", how="inner")
    bs = by_service.select("service_no", F.col("next_bus_mins").alias("_b1"), F.col("next_bus2_mins").alias("_b2"),
                           F.col("load").alias("_bl"), F.lit(True).alias("_found"))
    j = j.join(bs, on="service_no", how="left")
    mode = F.col("mode")
    (m1, m2), (l1, l2) = RAIL_HEADWAYS["MRT"], RAIL_HEADWAYS["LRT"]
    is_bus = mode == "BUS"
    nxt = F.when(is_bus, F.col("_b1")).when(mode == "MRT", F.lit(m1)).when(mode == "LRT", F.lit(l1))
    nxt2 = F.when(is_bus, F.col("_b2")).when(mode == "MRT", F.lit(m2)).when(mode == "LRT", F.lit(l2))
    load = F.when(is_bus, F.col("_bl"))
    has_live = F.when(is_bus, F.coalesce(F.col("_found"), F.lit(False))).otherwise(mode.isin("MRT", "LRT"))
    j = j.select("event_id", "mode", "service_no", nxt.cast("int").alias("next_mins"),
                 nxt2.cast("int").alias("next2_mins"), load.alias("load"), has_live.alias("has_live"))
    fmt = lambda c: F.when(F.col(c).isNotNull(), local_clock(add_minutes(as_of, F.col(c))))
    return j.withColumn("next_time", fmt("next_mins")).withColumn("next2_time", fmt("next2_mins"))


def leave_now_arrivals(best: DataFrame, legs: DataFrame, by_service: DataFrame, as_of: Column) -> DataFrame:
    """Arrival and slack when leaving now, adding the wait beyond 5 minutes for the first bus."""
    fb = first_leg(legs, "bus").filter(F.col("service_no") != "").select("option_id", "service_no")
    raw = by_service.select("service_no", F.col("next_bus_mins").alias("_raw"))
    j = (best.select("event_id", "option_id", "start_time", "total_duration_min")
         .join(fb, on="option_id", how="left").join(raw, on="service_no", how="left"))
    extra = F.when(F.col("_raw") > BUS_GRACE_MIN, F.col("_raw") - BUS_GRACE_MIN).otherwise(F.lit(0)).cast("int")
    j = j.withColumn("extra_wait_min", extra)
    j = j.withColumn("arrival", add_minutes(as_of, F.col("total_duration_min") + F.col("extra_wait_min")))
    early = (F.unix_micros("start_time") - F.unix_micros("arrival")) / F.lit(60_000_000.0)
    return j.select("event_id", "extra_wait_min", "arrival", early.alias("mins_early"))


def rain_walk_warnings(routes: DataFrame, legs: DataFrame) -> DataFrame:
    """One warning per WALK leg over 400 m of an option whose destination expects rain."""
    wet = routes.filter(F.col("is_rainy")).select("option_id")
    l = legs.filter((F.col("mode") == "WALK") & (F.col("distance_m") > 400))
    j = l.join(wet, on="option_id", how="left_semi")
    warning = F.concat(F.lit("⚠ Rain during "), plain_int(F.col("duration_min")), F.lit("-min walk ("),
                       plain_int(F.col("distance_m")), F.lit("m): "), F.col("from_name"), F.lit(" → "), F.col("to_name"))
    return j.select("option_id", "leg_id", "leg_sequence", warning.alias("warning"))


def route_disruptions(legs: DataFrame, active: DataFrame) -> DataFrame:
    """Active alerts whose affected_line equals a non-empty rail service of the option."""
    lines = (legs.filter(F.col("mode").isin("MRT", "LRT") & (F.col("service_no") != ""))
             .select("option_id", F.col("service_no").alias("affected_line")).distinct())
    a = active.select("alert_id", "affected_line", "message", "fetched_at")
    j = lines.join(a, on="affected_line", how="inner")
    w = Window.partitionBy("option_id").orderBy(F.col("fetched_at").desc(), F.col("alert_id").desc())
    return j.withColumn("alert_pos", F.row_number().over(w)).select(
        "option_id", "alert_id", "affected_line", "message", "fetched_at", "alert_pos")


def alternatives_by_duration(best: DataFrame, routes: DataFrame, k: int | None = None) -> DataFrame:
    """The other options of each next event by planned duration, numbered alt_pos."""
    others = routes.filter(F.col("route_rank") > 1).join(best.select("event_id"), on="event_id", how="left_semi")
    w = Window.partitionBy("event_id").orderBy(F.col("total_duration_min").asc_nulls_last(), "option_id")
    out = others.withColumn("alt_pos", F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col("alt_pos") <= k)
    return out.select("event_id", "alt_pos", "option_id", "total_duration_min", "walk_distance_m", "num_transfers",
                      "fare")


def alternatives_by_arrival(best: DataFrame, routes: DataFrame, legs: DataFrame, by_service: DataFrame,
                            k: int | None = 3) -> DataFrame:
    """Other options ordered by duration plus the live wait for their first bus, numbered from 2."""
    modes = route_modes(legs).select("option_id", "is_walk_only")
    eligible = (best.select("event_id", "option_id").join(modes, on="option_id", how="left")
                .filter(~F.coalesce(F.col("is_walk_only"), F.lit(False))).select("event_id"))
    others = routes.filter(F.col("route_rank") > 1).join(eligible, on="event_id", how="left_semi")
    fl = first_leg(legs, "not_walk").select("option_id", F.col("mode").alias("_fm"), F.col("service_no").alias("_fs"))
    bs = by_service.select(F.col("service_no").alias("_fs"), F.col("next_bus_mins").alias("_eta"))
    j = others.join(fl, on="option_id", how="left").join(bs, on="_fs", how="left")
    wait = F.when((F.col("_fm") == "BUS") & (F.col("_fs") != ""), F.coalesce(F.col("_eta"), F.lit(0))).otherwise(0)
    j = j.withColumn("first_bus_wait_min", wait.cast("int"))
    j = j.withColumn("score_min", (F.col("total_duration_min") + F.col("first_bus_wait_min")).cast("int"))
    w = Window.partitionBy("event_id").orderBy("score_min", "total_duration_min", "option_id")
    j = j.withColumn("_n", F.row_number().over(w))
    if k is not None:
        j = j.filter(F.col("_n") <= k)
    return j.select("event_id", (F.col("_n") + 1).cast("int").alias("alt_number"), "option_id", "score_min",
                    "total_duration_min", "first_bus_wait_min")


def recommendations(best: DataFrame, legs: DataFrame, warnings: DataFrame, disruptions: DataFrame,
                    as_of: Column) -> DataFrame:
    """One recommendation row per best route: mode, times, first warning, newest disruption, reason."""
    modes = route_modes(legs).select("option_id", "mode_label")
    first_warn = warnings.groupBy("option_id").agg(F.min_by("warning", F.struct("leg_sequence", "leg_id")).alias("weather_warning"))
    newest = disruptions.groupBy("option_id").agg(
        F.max_by("message", F.struct("fetched_at", "alert_id")).alias("disruption_warning"))
    j = (best.join(modes, on="option_id", how="left").join(first_warn, on="option_id", how="left")
         .join(newest, on="option_id", how="left"))
    return j.select(
        "event_id", F.coalesce("mode_label", F.lit("Walk")).alias("recommended_mode"), "total_duration_min",
        "leave_by", "estimated_arrival", "weather_warning", "disruption_warning", "reason",
        as_of.alias("created_at"))


def briefing(users: DataFrame, best: DataFrame, otherwise: DataFrame, recs: DataFrame, live: DataFrame,
             predictions: DataFrame, as_of: Column) -> DataFrame:
    """One row per user: the trip ahead and the minutes until leaving for it.

    The trip is the user's ``best`` route, else their row in ``otherwise``. ``state`` is
    ``leave_later`` or ``overdue``, ``no_route`` for a trip without a route and ``no_trip``
    without a trip. Minutes are whole, truncated toward zero.
    """
    told = predictions.filter(F.col("option_id").isNotNull()).groupBy("option_id").agg(
        F.max_by(F.struct("predicted_min", "predicted_crowd"), F.struct("predicted_at", "prediction_id")).alias("_told"))
    route = best.select("user_id", "event_id", "option_id", "start_time", "location_raw")
    route = route.join(recs, "event_id").join(live.select("event_id", "next_mins", "load"), "event_id", "left")
    route = route.join(told, "option_id", "left")
    trip = ["event_id", "start_time", "location_raw"]
    rest = otherwise.join(route, "user_id", "left_anti").select("user_id", F.struct(*trip).alias("_trip"))
    j = users.select("user_id").join(route, "user_id", "left").join(rest, "user_id", "left")
    minutes = ((F.unix_micros("leave_by") - F.unix_micros(as_of)) / 60_000_000).cast("int")
    state = (F.when(minutes > 0, "leave_later").when(F.col("option_id").isNotNull(), "overdue")
             .when(F.col("_trip").isNotNull(), "no_route").otherwise("no_trip"))
    return j.select(
        "user_id", state.alias("state"), *[F.coalesce(c, f"_trip.{c}").alias(c) for c in trip], "option_id", "recommended_mode",
        "total_duration_min", "leave_by", minutes.alias("minutes_to_leave"), "next_mins", "load", "weather_warning",
        "disruption_warning", "reason", "_told.predicted_min", "_told.predicted_crowd")


def route_notes(alternatives: DataFrame, legs: DataFrame, by_service: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Ordered notes per alternative option.

    1. The first departure of its first transit leg, or that there is no live data.
    2. Each disrupted line it uses, or an all-clear when it uses rail without disruption.
    3. The live wait of every later bus leg on another service; waits over 10 minutes are flagged.
    """
    alts = alternatives.select("event_id", "alt_number", "option_id")
    l = legs.join(alts.select("option_id"), on="option_id", how="left_semi")
    bs = by_service.select("service_no", F.col("next_bus_mins").alias("_eta"))
    fl = first_leg(l, "not_walk").select("option_id", F.col("mode").alias("_fm"), F.col("service_no").alias("_fs"))
    first = fl.join(bs.withColumnRenamed("service_no", "_fs"), on="_fs", how="left")
    (m1, _), (l1, _) = RAIL_HEADWAYS["MRT"], RAIL_HEADWAYS["LRT"]
    first_mins = (F.when(F.col("_fm") == "BUS", F.col("_eta")).when(F.col("_fm") == "MRT", F.lit(m1))
                  .when(F.col("_fm") == "LRT", F.lit(l1)))
    note1 = F.when(first_mins.isNotNull(),
                   F.concat(F.lit("Next "), F.coalesce(F.nullif(F.col("_fs"), F.lit("")), F.col("_fm")),
                            F.lit(" in "), plain_int(first_mins), F.lit(" min"),
                            F.when((F.col("_fm") == "BUS") & (first_mins > LONG_WAIT_MIN), F.lit(" (long wait)"))
                            .otherwise(F.lit("")))).otherwise(F.lit("No live data"))
    n1 = first.select("option_id", F.lit(1).alias("_k"), F.lit(0).alias("_s"), note1.alias("note"))
    rail = (l.filter(F.col("mode").isin("MRT", "LRT")).groupBy("option_id").agg(F.lit(True).alias("_rail")))
    dis = disruptions.select("option_id", "affected_line", "alert_pos")
    n2a = dis.select("option_id", F.lit(2).alias("_k"), F.col("alert_pos").alias("_s"),
                     F.concat(F.lit("⚠ "), F.col("affected_line"), F.lit(" disrupted")).alias("note"))
    n2b = (rail.join(dis.select("option_id").distinct(), on="option_id", how="left_anti")
           .select("option_id", F.lit(2).alias("_k"), F.lit(0).alias("_s"), F.lit("✓ No rail disruptions").alias("note")))
    buses = (l.filter(F.col("mode") == "BUS").join(fl, on="option_id", how="inner")
             .filter(F.col("service_no") != F.col("_fs")).join(bs, on="service_no", how="left"))
    note3 = F.concat(F.lit("Bus "), F.col("service_no"), F.lit(": "),
                     F.when(F.col("_eta").isNotNull(), F.concat(plain_int(F.col("_eta")), F.lit(" min")))
                     .otherwise(F.lit("no live data")),
                     F.when(F.col("_eta") > LONG_WAIT_MIN, F.lit(" (long wait)")).otherwise(F.lit("")))
    n3 = buses.select("option_id", F.lit(3).alias("_k"), F.col("leg_sequence").alias("_s"), note3.alias("note"))
    notes = n1.unionByName(n2a).unionByName(n2b).unionByName(n3)
    g = notes.groupBy("option_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_k", "_s", "note"))), lambda x: x["note"]).alias("notes"))
    return alts.join(g, on="option_id", how="left").select("event_id", "alt_number", "option_id", "notes")


def recommendation_documents(ranked: DataFrame, events: DataFrame, legs: DataFrame, by_service: DataFrame,
                             weather_by_event: DataFrame) -> DataFrame:
    """One nested document per event: header, recommended route and all alternatives.

    Each route carries its ordered legs and the live arrival of its first bus
    (first transit leg with a service); null walk, transfers and fare read as 0.
    """
    leg_struct = F.struct("leg_sequence", "mode", "service_no", "from_name", "to_name", "duration_min", "distance_m",
                          "num_stops")
    per_opt = legs.groupBy("option_id").agg(F.array_sort(F.collect_list(leg_struct)).alias("legs"))
    fl = first_leg(legs, "transit_service").filter(F.col("mode") == "BUS").select("option_id", "service_no")
    live = fl.join(by_service.select("service_no", "next_bus_mins", "next_bus2_mins", "load"), on="service_no",
                   how="inner")
    r = (ranked.join(per_opt, on="option_id", how="left").join(live.drop("service_no"), on="option_id", how="left"))
    route = F.struct(
        "option_id", "total_duration_min",
        F.coalesce("walk_distance_m", F.lit(0)).alias("walk_distance_m"),
        F.coalesce("num_transfers", F.lit(0)).alias("num_transfers"),
        F.coalesce(F.col("fare").cast("double"), F.lit(0.0)).alias("fare"),
        F.coalesce("legs", F.array().cast("array<struct<leg_sequence:int,mode:string,service_no:string,"
                                          "from_name:string,to_name:string,duration_min:int,distance_m:int,"
                                          "num_stops:int>>")).alias("legs"),
        F.when(F.col("next_bus_mins").isNotNull() | F.col("load").isNotNull(),
               F.struct("next_bus_mins", "next_bus2_mins", "load")).alias("live_arrival"),
    )
    r = r.select("event_id", "route_rank", "total_duration_min", "option_id", "reason", "leave_by",
                 route.alias("route"))
    g = r.groupBy("event_id").agg(
        F.min_by(F.struct("route", "reason", "leave_by"), "route_rank").alias("_best"),
        F.array_sort(F.collect_list(F.when(F.col("route_rank") > 1,
                                           F.struct("total_duration_min", "option_id", "route")))).alias("_alts"),
    )
    ev = events.select("event_id", "title", "start_time", "location_raw")
    wx = weather_by_event.select("event_id", F.col("forecast").alias("weather_forecast"), "is_rainy")
    alert = ranked.groupBy("event_id").agg(F.max("alert_msg").alias("alert_msg"))
    d = g.join(ev, on="event_id", how="inner").join(wx, on="event_id", how="left").join(alert, on="event_id", how="left")
    return d.select(
        "event_id", F.coalesce("title", F.lit("")).alias("title"), "start_time", "location_raw",
        F.col("_best.leave_by").alias("leave_by"),
        F.coalesce(F.col("_best.reason"), F.lit("")).alias("recommendation_reason"),
        "weather_forecast", F.coalesce("is_rainy", F.lit(False)).alias("is_rainy"), "alert_msg",
        F.col("_best.route").alias("recommended_route"),
        F.transform("_alts", lambda x: x["route"]).alias("alternative_routes"),
    )


def service_wait_profile(arrivals: DataFrame, as_of: Column, long_wait_min: int = LONG_WAIT_MIN) -> DataFrame:
    """Typical waits and crowding per bus service and local hour of the poll.

    Copies of one (stop, service, poll time) count once.  Per service and hour:
    polls, mean and maximum first-bus wait, the share of polls over the
    long-wait threshold and the shares of seats, standing and limited standing
    among polls with a known load.  The aggregation combines map-side, so a busy
    interchange adds partial rows, not a hot task.
    """
    a = (arrivals.filter(F.col("fetched_at") <= as_of)
         .dropDuplicates(["bus_stop_code", "service_no", "fetched_at"]))
    known = F.col("load").isin("SEA", "SDA", "LSD")
    g = a.groupBy("service_no", local_hour(F.col("fetched_at")).alias("local_hour")).agg(
        F.count("*").alias("polls"),
        F.avg("next_bus_mins").alias("mean_wait_min"),
        F.max("next_bus_mins").alias("max_wait_min"),
        F.avg((F.col("next_bus_mins") > long_wait_min).cast("double")).alias("long_wait_share"),
        F.count_if(known).alias("_known"),
        F.count_if(F.col("load") == "SEA").alias("_sea"),
        F.count_if(F.col("load") == "SDA").alias("_sda"),
        F.count_if(F.col("load") == "LSD").alias("_lsd"),
    )
    share = lambda c: F.when(F.col("_known") > 0, F.col(c) / F.col("_known"))
    return g.select("service_no", "local_hour", "polls", "mean_wait_min", "max_wait_min", "long_wait_share",
                    share("_sea").alias("seats_share"), share("_sda").alias("standing_share"),
                    share("_lsd").alias("limited_share"))
