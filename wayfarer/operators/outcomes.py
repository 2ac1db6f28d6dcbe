"""Outcomes: snapshot lookups for trips, disruptions during a trip, backfills and evaluation.

Trips are predictions joined to their appointment.  Arrival snapshots are
looked up with the bucketed as-of and nearest-minute joins of
:mod:`wayfarer.operators.snapshots`, so a busy stop never sends all of its
history to one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.timefns import add_minutes
from wayfarer.operators.itinerary import first_leg
from wayfarer.operators.snapshots import DAY_US, asof_join, nearest_minute_join

SNAP_COLS = ["fetched_at", "next_bus_mins", "next_bus2_mins", "load"]
#: Look-ups over all services have no key to spread them, so they are spread by ten minutes of time.
ANY_SERVICE_BUCKET_US = 600_000_000


def boarding_trips(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Predictions with a boarding stop and service, joined to their appointment's start."""
    p = predictions.filter(F.col("boarding_stop_code").isNotNull() & F.col("transit_service_no").isNotNull())
    return p.join(events.select("event_id", "start_time"), on="event_id", how="inner").select(
        "prediction_id", F.col("boarding_stop_code").alias("bus_stop_code"),
        F.col("transit_service_no").alias("service_no"), "start_time")


def asof_bus_snapshots(trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The last snapshot of the trip's stop and service at or before its start."""
    a = arrivals.select("bus_stop_code", "service_no", *SNAP_COLS[1:], "fetched_at")
    j = asof_join(trips, a, ["bus_stop_code", "service_no"], "prediction_id", F.unix_micros("start_time"),
                  F.unix_micros("fetched_at"), SNAP_COLS)
    return trips.select("prediction_id").join(j, on="prediction_id", how="left").select(
        "prediction_id", F.col("_r.fetched_at").alias("snap_fetched_at"), F.col("_r.next_bus_mins").alias("next_bus_mins"),
        F.col("_r.next_bus2_mins").alias("next_bus2_mins"), F.col("_r.load").alias("load"))


def nearest_bus_snapshots(trips: DataFrame, arrivals: DataFrame, keys: list[str] | None = None,
                          tie_cols: list[str] | None = None) -> DataFrame:
    """The snapshot nearest the trip's start in whole minutes, before or after (ties: earlier)."""
    keys = keys or ["bus_stop_code", "service_no"]
    cols = ["fetched_at", "next_bus_mins", "load", "bus_stop_code"]
    j = nearest_minute_join(trips, arrivals, keys, "prediction_id", "start_time", "fetched_at",
                            list(dict.fromkeys(cols + keys)), tie_cols)
    return trips.select("prediction_id").join(j, on="prediction_id", how="left").select(
        "prediction_id", F.col("_r.fetched_at").alias("snap_fetched_at"), F.col("_r.next_bus_mins").alias("next_bus_mins"),
        F.col("_r.load").alias("load"),
        F.when(F.col("_r").isNotNull(), F.col("minutes_apart")).alias("minutes_apart"))


def rail_trips(predictions: DataFrame, events: DataFrame, options: DataFrame, legs: DataFrame) -> DataFrame:
    """Predictions whose option's first transit leg is rail with a line code."""
    fl = first_leg(legs, "transit").filter(F.col("mode").isin("MRT", "LRT") & (F.col("service_no") != ""))
    p = predictions.filter(F.col("option_id").isNotNull()).select("prediction_id", "event_id", "option_id")
    j = (p.join(options.select("option_id", "total_duration_min"), on="option_id", how="inner")
         .join(fl.select("option_id", F.col("service_no").alias("line"), "mode"), on="option_id", how="inner")
         .join(events.select("event_id", "start_time"), on="event_id", how="inner"))
    d = F.coalesce(F.when(F.col("total_duration_min") != 0, F.col("total_duration_min")), F.lit(30))
    return j.select("prediction_id", "line", "mode", "start_time", d.alias("_d"))


def disruptions_during_trip(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Heavy alerts on the trip's line within [start − 30 min, start + duration], inclusive.

    A range join: each trip is exploded into the day buckets its window spans
    and equi-joined to alerts on (line, bucket), then filtered exactly; an
    alert lies in one bucket, so nothing is counted twice.
    """
    lo = add_minutes(F.col("start_time"), F.lit(-30))
    hi = add_minutes(F.col("start_time"), F.col("_d"))
    t = trips.select("prediction_id", "line", lo.alias("_lo"), hi.alias("_hi"))
    t = t.select("*", F.explode(F.sequence(F.floor(F.unix_micros("_lo") / DAY_US), F.floor(F.unix_micros("_hi") / DAY_US))).alias("_b"))
    a = alerts.filter(F.col("severity") == "HEAVY").select(
        F.col("affected_line").alias("line"), "alert_id", "fetched_at", F.floor(F.unix_micros("fetched_at") / DAY_US).alias("_b"))
    j = t.join(a, on=["line", "_b"], how="inner").filter(F.col("fetched_at").between(F.col("_lo"), F.col("_hi")))
    c = j.groupBy("prediction_id").agg(F.count("*").alias("heavy_alerts"))
    return trips.select("prediction_id", "line").join(c, on="prediction_id", how="left").select(
        "prediction_id", "line", F.coalesce("heavy_alerts", F.lit(0)).cast("long").alias("heavy_alerts"))


class Sightings(NamedTuple):
    """What the arrival history says about past trips; each part is worked out only where it is used."""

    at_stop: DataFrame  #: prediction_id, next_bus_mins, load: nearest snapshot of the trip's stop and service
    of_service: DataFrame  #: prediction_id, load: nearest snapshot of the service at any stop, for trips without a stop
    of_any: DataFrame  #: _start, _any_eta: minutes told by the last snapshot of any service at each start


def without_outcome(predictions: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """Predictions of past appointments that lack an actual journey time or crowd level, with their start."""
    p = predictions.join(events.select("event_id", "start_time"), on="event_id", how="inner")
    return p.filter((F.col("actual_min").isNull() | F.col("actual_crowd").isNull()) & (F.col("start_time") < as_of))


def sightings(trips: DataFrame, arrivals: DataFrame, as_of: Column) -> Sightings:
    """Arrivals looked up for predictions with their ``start_time``, as known at ``as_of``."""
    a = arrivals.filter(F.col("fetched_at") <= as_of)
    served = trips.filter(F.col("transit_service_no").isNotNull()).select(
        "prediction_id", F.col("boarding_stop_code").alias("bus_stop_code"), F.col("transit_service_no").alias("service_no"),
        "start_time")
    at_stop = nearest_bus_snapshots(served.filter(F.col("bus_stop_code").isNotNull()), a)
    of_service = nearest_bus_snapshots(served.filter(F.col("bus_stop_code").isNull()).drop("bus_stop_code"), a,
                                       keys=["service_no"], tie_cols=["bus_stop_code"])
    # Any service: one snapshot per poll time, looked up once per distinct start time.
    any_bus = (a.groupBy(F.unix_micros("fetched_at").alias("_at"))
             .agg(F.max_by("next_bus_mins", F.struct("bus_stop_code", "service_no")).alias("_eta")).withColumn("_k", F.lit(1)))
    starts = trips.select("start_time").distinct().select("start_time", F.unix_micros("start_time").alias("_start"), F.lit(1).alias("_k"))
    found = asof_join(starts, any_bus, ["_k"], "_start", F.col("_start"), F.col("_at"), ["_eta"],
                      bucket=ANY_SERVICE_BUCKET_US)
    seen = F.col("snap_fetched_at").isNotNull()
    return Sightings(at_stop.filter(seen).select("prediction_id", "next_bus_mins", "load"),
                     of_service.filter(seen).select("prediction_id", "load"),
                     found.select("_start", F.col("_r._eta").alias("_any_eta")))


def backfill_crowds(predictions: DataFrame, events: DataFrame, arrivals: DataFrame, as_of: Column,
                    seen: Sightings | None = None) -> DataFrame:
    """Fill null actual_crowd of past trips with the load of the snapshot nearest the start.

    Keyed by boarding stop and service when the stop is known, else by service
    at any stop (ties: smaller stop code).  With ``seen``, the arrival history isn't read.
    Output: prediction_id, actual_crowd, filled.
    """
    p = predictions.join(events.select("event_id", "start_time"), on="event_id", how="left")
    need = p.filter(F.col("actual_crowd").isNull() & F.col("transit_service_no").isNotNull()
                    & (F.col("start_time") < as_of))
    seen = seen or sightings(need, arrivals, as_of)
    snaps = need.select("prediction_id").join(
        seen.at_stop.select("prediction_id", "load").unionByName(seen.of_service), on="prediction_id").withColumnRenamed("load", "_load")
    j = predictions.select("prediction_id", "actual_crowd").join(snaps, on="prediction_id", how="left")
    filled = F.col("_load").isNotNull()
    return j.select("prediction_id", F.when(filled, F.col("_load")).otherwise(F.col("actual_crowd")).alias("actual_crowd"),
                    filled.alias("filled"))


def live_alightings(trips: DataFrame, polls: DataFrame, recent_hours: int = 3) -> DataFrame:
    """Whole minutes until a trip's bus reached its alighting stop, as told by a live request.

    The first usable request after the trip's start counts, if made within ``recent_hours``.
    Failed requests, answers without an arrival and arrivals that were past already are skipped.
    """
    usable = polls.filter((F.col("http_status") == 200) & (F.col("estimated_arrival") >= F.col("polled_at")))
    asked = trips.filter(F.col("alighting_stop_code").isNotNull() & F.col("transit_service_no").isNotNull()).select(
        "prediction_id", F.col("alighting_stop_code").alias("bus_stop_code"), F.col("transit_service_no").alias("service_no"),
        "start_time")
    found = asof_join(asked, usable, ["bus_stop_code", "service_no"], "prediction_id", F.unix_micros("start_time"),
                      F.unix_micros("polled_at"), ["polled_at", "estimated_arrival"], "forward",
                      [F.unix_micros("estimated_arrival")])
    found = asked.select("prediction_id", "start_time").join(found, "prediction_id").filter(
        F.col("_r.polled_at") <= add_minutes(F.col("start_time"), F.lit(60 * recent_hours)))
    away = (F.unix_micros("_r.estimated_arrival") - F.unix_micros("_r.polled_at")) / 60_000_000
    return found.select("prediction_id", F.floor(away).cast("int").alias("minutes_away"))


def backfill_durations(predictions: DataFrame, events: DataFrame, options: DataFrame, legs: DataFrame,
                       arrivals: DataFrame, alerts: DataFrame, polls: DataFrame, as_of: Column,
                       recent_hours: int = 3, seen: Sightings | None = None) -> DataFrame:
    """Fill null actual_min of past appointments by the first transit mode of the option.

    BUS with a live answer for the alighting stop (see :func:`live_alightings`): boarding wait
    (default 5) + minutes from the request to the bus's arrival + walking minutes.  BUS with boarding stop
    and service: planned + boarding wait (default 0).  Other BUS: the event's
    shortest plan + the ETA of the last snapshot of any service at or before the
    start.  Rail: planned + 20 when a heavy alert hit the line during the trip,
    else + 4 (MRT) or + 7 (LRT).  Otherwise planned, or 0 without an option.
    With ``seen``, the arrival history isn't read.
    Output: prediction_id, actual_min, actual_source, filled.
    """
    from wayfarer.operators.itinerary import walking_minutes

    alerts = alerts.filter(F.col("fetched_at") <= as_of)
    p = predictions.join(events.select("event_id", "start_time"), on="event_id", how="inner")
    need = p.filter(F.col("actual_min").isNull() & (F.col("start_time") < as_of))
    opt = options.select("option_id", "event_id", "total_duration_min")
    fl = first_leg(legs, "transit").select("option_id", F.col("mode").alias("_mode"))
    walk = walking_minutes(options, legs)
    shortest = opt.groupBy("event_id").agg(F.min("total_duration_min").alias("_shortest"))
    base = (need.join(opt.drop("event_id"), on="option_id", how="left").join(fl, on="option_id", how="left")
            .join(walk, on="option_id", how="left").join(shortest, on="event_id", how="left"))

    seen = seen or sightings(need, arrivals, as_of)
    wait = seen.at_stop.select("prediction_id", F.col("next_bus_mins").alias("_board_wait"))
    al = live_alightings(need, polls.filter(F.col("polled_at") <= as_of), recent_hours)
    anyeta = need.select("prediction_id", F.unix_micros("start_time").alias("_start")).join(
        seen.of_any, on="_start", how="inner").select("prediction_id", "_any_eta")
    rt = rail_trips(need.drop("start_time"), events, options, legs)
    dis = disruptions_during_trip(rt, alerts).select("prediction_id", "heavy_alerts")

    j = (base.join(wait, on="prediction_id", how="left").join(al, on="prediction_id", how="left")
         .join(anyeta, on="prediction_id", how="left").join(dis, on="prediction_id", how="left"))
    planned = F.col("total_duration_min")
    is_bus = F.col("_mode") == "BUS"
    rules = [
        (is_bus & F.col("minutes_away").isNotNull(),
         F.coalesce(F.col("_board_wait"), F.lit(5)) + F.col("minutes_away") + F.coalesce(F.col("walk_min"), F.lit(0)), "bus_live"),
        (is_bus & F.col("boarding_stop_code").isNotNull() & F.col("transit_service_no").isNotNull(),
         planned + F.coalesce(F.col("_board_wait"), F.lit(0)), "bus_boarding_wait"),
        (is_bus, F.coalesce(F.col("_shortest"), F.lit(0)) + F.coalesce(F.col("_any_eta"), F.lit(0)), "bus_any_service"),
        (F.col("_mode").isin("MRT", "LRT") & (F.coalesce(F.col("heavy_alerts"), F.lit(0)) > 0), planned + 20, "rail_disrupted"),
        (F.col("_mode") == "MRT", planned + 4, "rail_headway"),
        (F.col("_mode") == "LRT", planned + 7, "rail_headway"),
    ]
    value, source = F.coalesce(planned, F.lit(0)), F.lit("planned")
    for cond, v, s in reversed(rules):
        value = F.when(cond, v).otherwise(value)
        source = F.when(cond, F.lit(s)).otherwise(source)
    filled = j.select("prediction_id", value.cast("int").alias("_fill"), source.alias("actual_source"))
    out = predictions.select("prediction_id", "actual_min").join(filled, on="prediction_id", how="left")
    return out.select("prediction_id", F.coalesce("actual_min", "_fill").alias("actual_min"), "actual_source",
                      F.col("_fill").isNotNull().alias("filled"))


def evaluation_window(predictions: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    return predictions.filter((F.col("predicted_at") > add_minutes(as_of, F.lit(-days * 1440))) & (F.col("predicted_at") <= as_of))


def evaluate(predictions: DataFrame, as_of: Column, min_rows: int = 7, drift_mae: float = 10.0) -> DataFrame:
    """Seven-day MAE and crowd accuracy over labelled rows; empty under ``min_rows`` labelled rows."""
    lab = evaluation_window(predictions, as_of).filter(F.col("actual_min").isNotNull())
    both = F.col("predicted_crowd").isNotNull() & F.col("actual_crowd").isNotNull()
    g = lab.agg(
        F.count("*").alias("n_labelled"),
        F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))).alias("mae"),
        F.count_if(both).alias("crowd_n"),
        F.count_if(both & (F.col("predicted_crowd") == F.col("actual_crowd"))).alias("_hits"),
    )
    g = g.filter(F.col("n_labelled") >= min_rows)
    return g.select("n_labelled", "mae", "crowd_n",
                    F.when(F.col("crowd_n") > 0, F.col("_hits") / F.col("crowd_n")).alias("crowd_accuracy"),
                    (F.col("mae") > drift_mae).alias("drift"))


def event_predictions(predictions: DataFrame, options: DataFrame, event_id: str | None = None,
                      prediction_id: str | None = None) -> DataFrame:
    """Predicted and actual outcomes per option, numbered by planned duration within each event."""
    p = predictions.filter(F.col("option_id").isNotNull())
    if event_id is not None:
        p = p.filter(F.col("event_id") == event_id)
    if prediction_id is not None:
        p = p.filter(F.col("prediction_id") == prediction_id)
    j = p.join(options.select("option_id", "total_duration_min"), on="option_id", how="inner")
    w = Window.partitionBy("event_id").orderBy(F.col("total_duration_min").asc_nulls_last(), "option_id")
    return j.withColumn("pos", F.row_number().over(w)).select(
        "event_id", "pos", "prediction_id", "option_id", "total_duration_min", "predicted_min", "actual_min",
        "predicted_crowd", "actual_crowd", "model_version", "mae_7day", "predicted_at")


def prediction_error_by_mode(predictions: DataFrame, legs: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Seven-day journey-time error per first transit mode of the predicted option.

    Labelled rows of the evaluation window, grouped by the mode of the option's
    first BUS/MRT/LRT leg ('NONE' without one): rows, MAE, mean signed error
    (positive when journeys took longer than predicted).
    """
    lab = evaluation_window(predictions, as_of, days).filter(F.col("actual_min").isNotNull())
    fl = first_leg(legs, "transit").select("option_id", F.col("mode").alias("transit_mode"))
    j = lab.join(fl, on="option_id", how="left").withColumn("transit_mode", F.coalesce("transit_mode", F.lit("NONE")))
    err = F.col("actual_min") - F.col("predicted_min")
    return j.groupBy("transit_mode").agg(F.count("*").alias("rows"), F.avg(F.abs(err)).alias("mae"),
                                         F.avg(err).alias("mean_error"))
