"""Places: address search terms, geocoding, weather areas, nearest stops, stop-name
matching, next and default destinations, walking offers.

Lookups are equi-joins on distinct keys (addresses, search terms, grid cells), so
a popular address or place costs one row, not one per user or appointment.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_m, within_bounds
from wayfarer.functions.text import normalise_name, strip_ws
from wayfarer.functions.timefns import LOCAL_OFFSET_S, to_utc_datetime, ts_lit

POSTCODE = r"\b(\d{6})\b"

#: Grids of the nearest-stop search, each with cells twice as wide as the one before.
GRIDS = 20
#: Stops that one row of a cell holds at most, as a power of two.
STOPS_PER_ROW_BITS = 13


# ---------------------------------------------------------------- search terms and geocoding


def address_candidates(addresses: DataFrame) -> DataFrame:
    """Ordered geocoder search terms per address text: address, priority, term."""
    a = F.col("address")
    t1 = a
    t2v = strip_ws(F.replace(a, F.lit(", Singapore"), F.lit("")))
    t2 = F.when(t2v != t1, t2v)
    t3v = strip_ws(F.substring_index(t2v, ",", 1))
    t3 = F.when((t3v != "") & (t3v != t1) & (t3v != F.coalesce(t2, F.lit(""))) , t3v)
    post = F.regexp_extract(a, POSTCODE, 1)
    post_new = F.when((post != "") & (post != t1) & (post != F.coalesce(t2, F.lit(""))) & (post != F.coalesce(t3, F.lit(""))), post)
    terms = F.array_compact(F.array(post_new, t1, t2, t3))
    d = addresses.select("address").filter(F.col("address").isNotNull()).distinct()
    ex = d.select("address", F.posexplode(terms).alias("p", "term"))
    return ex.select("address", (F.col("p") + 1).cast("int").alias("priority"), "term")


def geocode(addresses: DataFrame, answers: DataFrame) -> DataFrame:
    """Resolve addresses to the first term, by priority, whose top hit lies in the service area.

    ``answers`` is one row per term (term, lat, lng).  Output: address, lat, lng, term
    (nulls when nothing resolves).
    """
    cand = address_candidates(addresses)
    ok = answers.filter(within_bounds(F.col("lat"), F.col("lng")))
    hits = cand.join(ok, on="term", how="inner")
    best = hits.groupBy("address").agg(F.min_by(F.struct("lat", "lng", "term"), "priority").alias("_h"))
    d = addresses.select("address").filter(F.col("address").isNotNull()).distinct()
    return d.join(best, on="address", how="left").select("address", "_h.lat", "_h.lng", "_h.term")


def user_addresses(users: DataFrame) -> DataFrame:
    return (users.select(F.col("home_address").alias("address"))
            .unionByName(users.select(F.col("work_address").alias("address")))
            .filter(F.col("address").isNotNull()).distinct())


# ---------------------------------------------------------------- weather areas


def assign_weather_areas(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Nearest forecast area of each destination; ties go to the earlier area in the list.

    The area list comes from one forecast poll (a few dozen rows); it is
    gathered into one array by a scalar subquery and every destination is
    compared with it in place, with no join.
    """
    ok = areas.filter(F.col("area_lat").isNotNull() & F.col("area_lng").isNotNull()
                      & (F.col("area_lat") != 0) & (F.col("area_lng") != 0))
    arr = ok.agg(F.collect_list(F.struct("feed_pos", "area", "area_lat", "area_lng"))).scalar()
    e = (events.filter(F.col("dest_lat").isNotNull() & F.col("dest_lng").isNotNull())
         .select("event_id", "dest_lat", "dest_lng", arr.alias("_areas")))
    best = F.array_min(F.transform(F.col("_areas"), lambda x: F.struct(
        haversine_m(F.col("dest_lat"), F.col("dest_lng"), x["area_lat"], x["area_lng"]).alias("d"),
        x["feed_pos"].alias("p"), x["area"].alias("a"))))
    return e.select("event_id", best["a"].alias("nearest_weather_area"), best["d"].alias("distance_m")).filter(
        F.col("nearest_weather_area").isNotNull())


# ---------------------------------------------------------------- next and default destinations


def next_events(events: DataFrame, as_of: Column) -> DataFrame:
    """Each user's earliest usable event after ``as_of`` (ties: smaller event_id)."""
    e = events.filter((F.col("start_time") > as_of) & within_bounds(F.col("dest_lat"), F.col("dest_lng")))
    cols = ["event_id", "start_time", "title", "location_raw", "dest_lat", "dest_lng"]
    g = e.groupBy("user_id").agg(F.min_by(F.struct(*cols), F.struct("start_time", "event_id")).alias("_e"))
    return g.select("user_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def default_destinations(users: DataFrame, next_ev: DataFrame, resolved: DataFrame, origins: DataFrame,
                         as_of, home_radius_m: float = 3000.0) -> DataFrame:
    """A default commute for users without a usable next event, by the local hour of ``as_of``.

    08:00-09:59 local: to work, starting 09:00.  From 16:00: home, starting
    18:30 (before 18:00) or in 30 minutes (from 18:00, unless already within
    3 km of home).  Other hours, or an address that does not resolve: no row.
    """
    now = to_utc_datetime(as_of)
    local = now + timedelta(seconds=LOCAL_OFFSET_S)
    h, day = local.hour, local.strftime("%Y%m%d")
    local_midnight = datetime(local.year, local.month, local.day, tzinfo=timezone.utc) - timedelta(seconds=LOCAL_OFFSET_S)
    if 8 <= h < 10:
        kind, col, title, start = "WORK", "work_address", "Work / School (default)", local_midnight + timedelta(hours=9)
    elif h >= 16:
        kind, col, title = "HOME", "home_address", "Home (default destination)"
        start = local_midnight + timedelta(hours=18, minutes=30) if h < 18 else now + timedelta(minutes=30)
    else:
        return users.select("user_id").limit(0).select(
            "user_id", *[F.lit(None).cast(t).alias(c) for c, t in [
                ("event_id", "string"), ("title", "string"), ("start_time", "timestamp"), ("location_raw", "string"),
                ("dest_lat", "double"), ("dest_lng", "double")]])
    u = users.join(next_ev.select("user_id"), on="user_id", how="left_anti").select("user_id", F.col(col).alias("address"))
    u = u.join(resolved.filter(F.col("lat").isNotNull()), on="address", how="inner")
    if kind == "HOME" and h >= 18:
        u = u.join(origins, on="user_id", how="left").filter(
            ~F.coalesce(haversine_m(F.col("origin_lat"), F.col("origin_lng"), F.col("lat"), F.col("lng")) < home_radius_m,
                        F.lit(False)))
    return u.select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit(f":DEFAULT_{kind}_COMMUTE_{day}")).alias("event_id"),
        F.lit(title).alias("title"), ts_lit(start).alias("start_time"), F.col("address").alias("location_raw"),
        F.col("lat").alias("dest_lat"), F.col("lng").alias("dest_lng"))


def stale_events(events: DataFrame, next_ev: DataFrame, as_of: Column) -> DataFrame:
    """Future events of users with an active event, other than that event."""
    act = next_ev.select("user_id", F.col("event_id").alias("_active"))
    return (events.filter(F.col("start_time") > as_of).join(act, on="user_id", how="inner")
            .filter(F.col("event_id") != F.col("_active")).select("event_id", "user_id"))


def purge_counts(stale: DataFrame, options: DataFrame, legs: DataFrame) -> DataFrame:
    """Per stale event, how many options and legs the purge removes."""
    so = options.select("option_id", "event_id").join(stale.select("event_id"), on="event_id", how="left_semi")
    lc = legs.groupBy("option_id").agg(F.count("*").alias("_legs"))
    per_opt = so.join(lc, on="option_id", how="left")
    per_ev = per_opt.groupBy("event_id").agg(F.count("*").alias("options_removed"),
                                             F.coalesce(F.sum("_legs"), F.lit(0)).alias("legs_removed"))
    return stale.join(per_ev, on="event_id", how="left").select(
        "event_id", "user_id", F.coalesce("options_removed", F.lit(0)).cast("long").alias("options_removed"),
        F.coalesce("legs_removed", F.lit(0)).cast("long").alias("legs_removed"))


def destination_shifts(old: DataFrame, new: DataFrame, min_m: float = 50.0) -> DataFrame:
    """Events whose destination moved more than ``min_m`` metres between two snapshots."""
    o = old.select("event_id", F.col("dest_lat").alias("old_lat"), F.col("dest_lng").alias("old_lng"))
    n = new.select("event_id", F.col("dest_lat").alias("new_lat"), F.col("dest_lng").alias("new_lng"))
    j = o.join(n, on="event_id", how="inner").filter(
        F.col("old_lat").isNotNull() & F.col("old_lng").isNotNull() & F.col("new_lat").isNotNull() & F.col("new_lng").isNotNull())
    j = j.withColumn("shift_m", haversine_m(F.col("old_lat"), F.col("old_lng"), F.col("new_lat"), F.col("new_lng")))
    return j.filter(F.col("shift_m") > min_m)


# ---------------------------------------------------------------- nearest stops


def searchable_stops(clean_catalog: DataFrame) -> DataFrame:
    return clean_catalog.filter(within_bounds(F.col("Latitude"), F.col("Longitude"))).select(
        F.col("BusStopCode").alias("bus_stop_code"), F.col("Latitude").alias("s_lat"),
        F.col("Longitude").alias("s_lng"), "catalog_pos")


def nearest_stops(points: DataFrame, stops: DataFrame, k: int = 5, cell_deg: float = 0.0025) -> DataFrame:
    """The k nearest stops of every point (user_id, p_lat, p_lng), exactly, for any number of stops.

    Stops are entered in grids of growing cells, each in its own cell and the eight around
    it. The finest cell of a point with k entries proves that k stops are near; the cell two
    grids up, four times as wide, then has every stop that can be nearer (up to 50 degrees of
    latitude). The widest grid spans the globe and serves points with fewer than k stops.
    A cell keeps its stops in a few rows, and a point takes its k nearest from each as they
    meet, so that pairs of points and stops are never held together. Points shared by many
    users are searched once. Distances equal to the millimetre tie and go to the smaller
    catalog_pos.
    """
    grids = range(GRIDS)

    def cells(lat: str, lng: str) -> dict[str, Column]:
        width = F.lit(cell_deg) * F.pow(F.lit(2.0), F.col("grid"))
        return {"ci": F.floor(F.col(lat) / width), "cj": F.floor(F.col(lng) / width)}

    def away(stop: Column) -> Column:
        metres = haversine_m(F.col("p_lat"), F.col("p_lng"), stop["s_lat"], stop["s_lng"])
        return F.struct(F.round(metres, 3).alias("mm"), stop["catalog_pos"].alias("catalog_pos"),
                        stop["bus_stop_code"].alias("bus_stop_code"), metres.alias("distance_m"))

    def first_k(found: Column) -> Column:
        return F.slice(F.sort_array(found), 1, k)

    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    near = stops.withColumn("part", F.shiftright(F.monotonically_increasing_id(), STOPS_PER_ROW_BITS))
    near = near.select("*", F.explode(F.array(*map(F.lit, grids))).alias("grid")).withColumns(cells("s_lat", "s_lng"))
    near = near.withColumn("step", F.explode(steps)).withColumns(
        {"ci": F.col("ci") + F.col("step.i"), "cj": F.col("cj") + F.col("step.j")})
    near = near.groupBy("grid", "ci", "cj", "part").agg(
        F.collect_list(F.struct("s_lat", "s_lng", "catalog_pos", "bus_stop_code")).alias("stops"))
    enough = near.groupBy("grid", "ci", "cj").agg(F.sum(F.size("stops")).alias("n")).filter(F.col("n") >= k)
    spots = points.select("p_lat", "p_lng").distinct()
    proven = spots.select("*", F.explode(F.array(*map(F.lit, grids[:-2]))).alias("grid")).withColumns(cells("p_lat", "p_lng"))
    proven = proven.join(enough, ["grid", "ci", "cj"]).groupBy("p_lat", "p_lng").agg((F.min("grid") + 2).alias("grid"))
    spots = spots.join(proven, ["p_lat", "p_lng"], "left").fillna(grids[-1], ["grid"]).withColumns(cells("p_lat", "p_lng"))
    # Few bytes of points make much work, so they are spread by number and not by size.
    conf = points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    spots = spots.repartition(int(conf), "grid", "ci", "cj").hint("merge")
    found = spots.join(near, ["grid", "ci", "cj"]).select("p_lat", "p_lng", first_k(F.transform("stops", away)).alias("found"))
    found = found.groupBy("p_lat", "p_lng").agg(first_k(F.flatten(F.collect_list("found"))).alias("found"))
    found = found.select("p_lat", "p_lng", F.posexplode("found").alias("pos", "stop"))
    return points.join(found, ["p_lat", "p_lng"]).select(
        "user_id", (F.col("pos") + 1).alias("rank"), "stop.bus_stop_code", "stop.distance_m")


def first_live_stop(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Per user, the nearest candidate whose arrival service answered (HTTP 200).

    A missing response or a 404 moves to the next candidate; any other status
    ends the search with no row.  ``responses`` is one row per (user_id,
    bus_stop_code) with that stop's newest http_status.
    """
    j = candidates.join(responses, on=["user_id", "bus_stop_code"], how="inner").filter(F.col("http_status") != 404)
    g = j.groupBy("user_id").agg(F.min_by(F.struct("http_status", "bus_stop_code", "rank", "distance_m"), "rank").alias("_c"))
    return g.filter(F.col("_c.http_status") == 200).select("user_id", "_c.bus_stop_code", "_c.rank", "_c.distance_m")


# ---------------------------------------------------------------- stop-name matching


def match_stop_names(names: DataFrame, stops: DataFrame, prefix_len: int = 15, min_len: int = 5) -> DataFrame:
    """Catalogue code for each stop name: exact normalised match first, then the name's
    first 15 characters as a substring of a description; the first catalogue row wins.

    The substring search is exact but join-based: descriptions are indexed by
    every ``min_len``-character shingle, each prefix looks up its own first
    shingle, and only those candidates are tested with ``contains``.
    """
    n = names.select("to_name").filter(F.col("to_name").isNotNull() & (F.col("to_name") != "")).distinct()
    n = n.withColumn("_norm", normalise_name(F.col("to_name")))
    cat = stops.filter(F.col("Description").isNotNull()).select(
        F.substring_index(F.col("BusStopCode"), ".", 1).alias("code"), normalise_name(F.col("Description")).alias("_desc"),
        "catalog_pos")
    exact = (cat.groupBy("_desc").agg(F.min_by("code", "catalog_pos").alias("_code"), F.min("catalog_pos").alias("_p"))
             .withColumnRenamed("_desc", "_norm"))
    names_norm = n.select("_norm").distinct()
    ex_hit = names_norm.join(exact, on="_norm", how="inner").select("_norm", F.col("_code").alias("_ex"))
    pref = (names_norm.join(ex_hit, on="_norm", how="left_anti")
            .withColumn("_p15", F.substring(F.col("_norm"), 1, prefix_len))
            .filter(F.length("_p15") >= min_len)
            .withColumn("_sh", F.substring(F.col("_p15"), 1, min_len)))
    shingles = cat.select("code", "_desc", "catalog_pos",
                          F.explode(F.array_distinct(F.transform(
                              F.sequence(F.lit(1), F.greatest(F.length("_desc") - min_len + 1, F.lit(1))),
                              lambda i: F.substring(F.col("_desc"), i, min_len)))).alias("_sh"))
    cand = pref.join(shingles, on="_sh", how="inner").filter(F.col("_desc").contains(F.col("_p15")))
    pr_hit = cand.groupBy("_norm").agg(F.min_by("code", "catalog_pos").alias("_pr"))
    out = n.join(ex_hit, on="_norm", how="left").join(pr_hit, on="_norm", how="left")
    return out.select(
        "to_name", F.coalesce("_ex", "_pr").alias("bus_stop_code"),
        F.when(F.col("_ex").isNotNull(), F.lit("exact")).when(F.col("_pr").isNotNull(), F.lit("prefix")).alias("match"))


# ---------------------------------------------------------------- walking


def walk_alternatives(best: DataFrame, events: DataFrame, origins: DataFrame, modes: DataFrame,
                      max_km: float = 5.0) -> DataFrame:
    """Walking instead of the recommended route: distance, minutes, steps, calories, offered."""
    e = events.select("event_id", "dest_lat", "dest_lng")
    j = (best.select("user_id", "event_id", "option_id", "is_rainy").join(e, on="event_id", how="inner")
         .filter(F.col("dest_lat").isNotNull() & F.col("dest_lng").isNotNull())
         .join(origins, on="user_id", how="left").join(modes.select("option_id", "is_walk_only"), on="option_id", how="left"))
    d = haversine_m(F.col("origin_lat"), F.col("origin_lng"), F.col("dest_lat"), F.col("dest_lng"))
    j = j.withColumn("distance_m", d).withColumn("_km", F.col("distance_m") / 1000)
    offered = F.coalesce(F.col("is_walk_only"), F.lit(False)) | (~F.col("is_rainy") & (F.col("_km") <= max_km))
    return j.select("user_id", "event_id", "distance_m",
                    F.bround(F.col("_km") / 5 * 60).cast("int").alias("walk_min"),
                    F.bround(F.col("distance_m") / 0.75).cast("int").alias("steps"),
                    F.bround(F.col("_km") * 63).cast("int").alias("kcal"),
                    F.coalesce(offered, F.lit(False)).alias("offered"))


def fitness_context(walks: DataFrame, steps_today: DataFrame, recovery: DataFrame, goal: int = 10_000) -> DataFrame:
    """Step progress and recovery band for every offered walk."""
    w = walks.filter(F.col("offered")).select("event_id", "user_id", F.col("steps").alias("_walk_steps"))
    j = (w.join(steps_today.select("user_id", F.col("steps").alias("today_steps")), on="user_id", how="left")
         .join(recovery, on="user_id", how="left"))
    proj = F.col("today_steps") + F.col("_walk_steps")
    band = (F.when(F.col("recovery_score") >= 67, F.lit("green")).when(F.col("recovery_score") >= 34, F.lit("yellow"))
            .when(F.col("recovery_score").isNotNull(), F.lit("red")))
    return j.select("event_id", "user_id", "today_steps", proj.cast("long").alias("projected_steps"),
                    F.when(proj.isNotNull(), F.least(F.lit(100), F.bround(proj / goal * 100))).cast("int").alias("goal_pct"),
                    "recovery_score", band.alias("recovery_band"))
