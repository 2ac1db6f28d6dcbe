"""Model inputs: scoring inputs, the two ordered feature vectors, labelled training
sets and rule-based cold-start rows.

Features stay Column expressions (no per-row Python); the vector is an
``array<double>`` that :func:`pyspark.ml.functions.array_to_vector` turns into
an MLlib vector at training and scoring time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import CROWD_SCORES, lookup
from wayfarer.functions.timefns import add_minutes, local_hour, local_weekday
from wayfarer.operators.itinerary import first_leg
from wayfarer.operators.outcomes import asof_bus_snapshots, boarding_trips
from wayfarer.operators.snapshots import asof_join

DEFAULT_ETA = 5
DEFAULT_DURATION = 30
RUSH_HOURS = [7, 8, 17, 18, 19]

DURATION_FEATURES = ["base_duration", "next_bus_mins", "walk_distance_m", "num_transfers", "is_rainy", "rain_exposure",
                     "rush_hour", "is_weekend", "hour_of_day", "day_of_week", "bus_crowd_score"]
CROWD_FEATURES = ["leave_hour", "day_of_week", "is_rainy", "rush_hour", "next_bus_mins", "next_bus2_mins",
                  "bus_headway_gap", "walk_distance_m", "num_transfers", "base_duration"]


def crowd_score(load: Column) -> Column:
    return F.coalesce(lookup(CROWD_SCORES, load), F.lit(0)).cast("int")


def rush(hour: Column, dow: Column) -> Column:
    return F.when(hour.isin(*RUSH_HOURS) & (dow < 5), 1).otherwise(0).cast("int")


def scoring_inputs(options: DataFrame, events: DataFrame, legs: DataFrame, by_service: DataFrame,
                   stop_names: DataFrame, weather_by_event: DataFrame, as_of: Column) -> DataFrame:
    """Every option of every future event with its first transit service and live bus inputs."""
    ev = events.filter(F.col("start_time") > as_of).select("event_id", "start_time")
    o = options.join(ev, on="event_id", how="inner")
    fl = first_leg(legs, "transit").select("option_id", F.col("mode").alias("transit_mode"),
                                           F.col("service_no").alias("transit_service_no"), "to_name")
    snap = by_service.select(F.col("service_no").alias("transit_service_no"), F.col("next_bus_mins").alias("_e1"),
                             F.col("next_bus2_mins").alias("_e2"), F.col("load").alias("_load"),
                             F.col("bus_stop_code").alias("_board"), F.lit(True).alias("_snap"))
    names = stop_names.select("to_name", F.col("bus_stop_code").alias("_alight"))
    j = (o.join(fl, on="option_id", how="left").join(snap, on="transit_service_no", how="left")
         .join(names, on="to_name", how="left")
         .join(weather_by_event.select("event_id", "is_rainy"), on="event_id", how="left"))
    live = (F.col("transit_mode") == "BUS") & F.coalesce(F.col("_snap"), F.lit(False))
    return j.select(
        "option_id", "event_id", F.col("total_duration_min").alias("base_duration"), "walk_distance_m", "num_transfers",
        "transit_mode", "transit_service_no",
        F.when(live, F.coalesce(F.col("_e1"), F.lit(DEFAULT_ETA))).otherwise(F.lit(DEFAULT_ETA)).cast("int").alias("next_bus_mins"),
        F.when(live, F.coalesce(F.col("_e2"), F.lit(DEFAULT_ETA))).otherwise(F.lit(DEFAULT_ETA)).cast("int").alias("next_bus2_mins"),
        F.when(live, F.col("_load")).alias("load"),
        F.when(live, F.col("_board")).alias("boarding_stop_code"),
        F.when(live, F.col("_alight")).alias("alighting_stop_code"),
        F.coalesce(F.col("is_rainy"), F.lit(False)).alias("is_rainy"),
        local_hour(F.col("start_time")).alias("hour_of_day"),
        local_weekday(F.col("start_time")).alias("day_of_week"),
        "start_time",
    )


def duration_features(inputs: DataFrame, week_start: str = "monday", kept: list[str] | None = None) -> DataFrame:
    """The eleven journey-time features, as columns and as one ordered ``features`` array, beside the ``kept`` columns."""
    dow = local_weekday(F.col("start_time"), week_start) if week_start != "monday" else F.col("day_of_week")
    rainy = F.col("is_rainy").cast("int")
    walk = F.coalesce(F.col("walk_distance_m"), F.lit(0)).cast("int")
    d = inputs.select(
        "option_id", F.col("base_duration").cast("int").alias("base_duration"), F.col("next_bus_mins").cast("int").alias("next_bus_mins"),
        walk.alias("walk_distance_m"), F.coalesce(F.col("num_transfers"), F.lit(0)).cast("int").alias("num_transfers"),
        rainy.alias("is_rainy"), (rainy * walk / 1000.0).alias("rain_exposure"),
        rush(F.col("hour_of_day"), dow).alias("rush_hour"), F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"), dow.cast("int").alias("day_of_week"),
        crowd_score(F.col("load")).alias("bus_crowd_score"), *(kept or []),
    )
    return d.withColumn("features", F.array(*[F.col(c).cast("double") for c in DURATION_FEATURES]))


def crowd_features(inputs: DataFrame, leave_by: DataFrame | None = None, week_start: str = "monday") -> DataFrame:
    """The ten crowd features; the leave hour comes from the stored recommendation when there is one."""
    i = inputs
    if leave_by is not None:
        i = i.join(leave_by.select("event_id", F.col("leave_by").alias("_leave_by")), on="event_id", how="left")
    else:
        i = i.withColumn("_leave_by", F.lit(None).cast("timestamp"))
    return _crowd_vector(i, week_start)


def _crowd_vector(i: DataFrame, week_start: str = "monday", kept: list[str] | None = None) -> DataFrame:
    """The crowd features of inputs that carry their ``_leave_by``, beside the ``kept`` columns."""
    dow = local_weekday(F.col("start_time"), week_start) if week_start != "monday" else F.col("day_of_week")
    leave_hour = F.coalesce(local_hour(F.col("_leave_by")), F.col("hour_of_day")).cast("int")
    e1, e2 = F.col("next_bus_mins"), F.col("next_bus2_mins")
    d = i.select(
        "option_id", leave_hour.alias("leave_hour"), dow.cast("int").alias("day_of_week"),
        F.col("is_rainy").cast("int").alias("is_rainy"), rush(leave_hour, dow).alias("rush_hour"),
        e1.cast("int").alias("next_bus_mins"), e2.cast("int").alias("next_bus2_mins"),
        F.greatest(F.lit(0), e2 - e1).cast("int").alias("bus_headway_gap"),
        F.coalesce(F.col("walk_distance_m"), F.lit(0)).cast("int").alias("walk_distance_m"),
        F.coalesce(F.col("num_transfers"), F.lit(0)).cast("int").alias("num_transfers"),
        F.coalesce(F.col("base_duration"), F.lit(DEFAULT_DURATION)).cast("int").alias("base_duration"),
        *(kept or []),
    )
    return d.withColumn("features", F.array(*[F.col(c).cast("double") for c in CROWD_FEATURES]))


def rain_at_start(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Per event, is_rainy of its area's newest forecast fetched at or before its start (false without)."""
    e = events.select("event_id", F.col("nearest_weather_area").alias("area"), "start_time")
    w = weather.select("area", "is_rainy", "fetched_at", "valid_start")
    j = asof_join(e, w, ["area"], "event_id", F.unix_micros("start_time"), F.unix_micros("fetched_at"), ["is_rainy"],
                  right_order=[F.unix_micros("valid_start")])
    return e.select("event_id").join(j, on="event_id", how="left").select(
        "event_id", F.coalesce(F.col("_r.is_rainy"), F.lit(False)).alias("is_rainy"))


def labelled_snapshots(predictions: DataFrame, events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The arrivals that both training sets look up, for predictions with either known outcome."""
    known = predictions.filter(F.col("actual_min").isNotNull() | F.col("actual_crowd").isNotNull())
    return asof_bus_snapshots(boarding_trips(known, events), arrivals)


def duration_training_set(predictions: DataFrame, events: DataFrame, options: DataFrame, arrivals: DataFrame,
                          weather: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Labelled journey-time rows with features as of each appointment's start.

    With :func:`labelled_snapshots` at hand, the arrival history isn't read.
    """
    p = predictions.filter(F.col("actual_min").isNotNull() & F.col("option_id").isNotNull())
    ev = events.select("event_id", "start_time", "nearest_weather_area")
    j = (p.select("prediction_id", "event_id", "option_id", "actual_min", "boarding_stop_code", "transit_service_no")
         .join(ev, on="event_id", how="inner")
         .join(options.select("option_id", "total_duration_min", "walk_distance_m", "num_transfers"), on="option_id", how="inner"))
    snaps = asof_bus_snapshots(boarding_trips(p, events), arrivals) if snapshots is None else snapshots
    rain = rain_at_start(events.join(p.select("event_id").distinct(), on="event_id", how="left_semi"), weather)
    j = j.join(snaps, on="prediction_id", how="left").join(rain, on="event_id", how="left")
    inputs = j.select(
        F.col("prediction_id").alias("option_id"), "start_time", F.col("total_duration_min").alias("base_duration"),
        F.coalesce(F.col("next_bus_mins"), F.lit(DEFAULT_ETA)).alias("next_bus_mins"), "walk_distance_m", "num_transfers",
        F.coalesce(F.col("is_rainy"), F.lit(False)).alias("is_rainy"), local_hour(F.col("start_time")).alias("hour_of_day"),
        local_weekday(F.col("start_time")).alias("day_of_week"), "load", F.col("actual_min").cast("double").alias("label"))
    return duration_features(inputs, kept=["label"]).select(F.col("option_id").alias("prediction_id"), "features", "label")


def crowd_training_set(predictions: DataFrame, events: DataFrame, options: DataFrame, arrivals: DataFrame,
                       weather: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Labelled crowd rows: SEA 0, SDA 1, LSD 2 (anything else 0); ``snapshots`` as for journey times."""
    p = predictions.filter(F.col("actual_crowd").isNotNull())
    ev = events.select("event_id", "start_time", "nearest_weather_area")
    j = (p.select("prediction_id", "event_id", "option_id", "actual_crowd").join(ev, on="event_id", how="inner")
         .join(options.select("option_id", "total_duration_min", "walk_distance_m", "num_transfers"), on="option_id", how="left"))
    snaps = asof_bus_snapshots(boarding_trips(p, events), arrivals) if snapshots is None else snapshots
    rain = rain_at_start(events.join(p.select("event_id").distinct(), on="event_id", how="left_semi"), weather)
    j = j.join(snaps, on="prediction_id", how="left").join(rain, on="event_id", how="left")
    leave = F.when(F.col("total_duration_min").isNotNull(),
                   add_minutes(F.col("start_time"), -(F.col("total_duration_min") + 10))).otherwise(F.col("start_time"))
    inputs = j.select(
        F.col("prediction_id").alias("option_id"), "start_time", leave.alias("_leave_by"),
        F.col("total_duration_min").alias("base_duration"), "walk_distance_m", "num_transfers",
        F.coalesce(F.col("next_bus_mins"), F.lit(DEFAULT_ETA)).alias("next_bus_mins"),
        F.coalesce(F.col("next_bus2_mins"), F.lit(DEFAULT_ETA)).alias("next_bus2_mins"),
        F.coalesce(F.col("is_rainy"), F.lit(False)).alias("is_rainy"),
        local_hour(F.col("start_time")).alias("hour_of_day"), local_weekday(F.col("start_time")).alias("day_of_week"),
        crowd_score(F.col("actual_crowd")).cast("double").alias("label"))
    return _crowd_vector(inputs, kept=["label"]).select(F.col("option_id").alias("prediction_id"), "features", "label")


def cold_start_durations(features: DataFrame) -> DataFrame:
    """Rule-based label: base plus overheads for rain, rush hour, weekend, long waits and crowding."""
    b = F.col("base_duration").cast("double")
    over = F.lit(0.0)
    over = over + F.when(F.col("is_rainy") == 1, b * 0.08 + 5).otherwise(0.0)
    over = over + F.when(F.col("rush_hour") == 1, b * 0.15).otherwise(0.0)
    over = over - F.when(F.col("is_weekend") == 1, b * 0.05).otherwise(0.0)
    over = over + F.when(F.col("next_bus_mins") > 10, 8.0).otherwise(0.0)
    over = over + F.when(F.col("bus_crowd_score") == 2, 3.0).otherwise(0.0)
    label = F.greatest((b + over).cast("long"), F.col("base_duration").cast("long")).cast("int")
    return features.select("option_id", label.alias("label_min"))


# Crowd priors (p_sea, p_sda, p_lsd), first matching rule wins.
CROWD_PRIORS = [
    ("rush_rain", (0.10, 0.40, 0.50)),
    ("rush_gap", (0.05, 0.45, 0.50)),
    ("rush", (0.10, 0.70, 0.20)),
    ("rain", (0.30, 0.50, 0.20)),
    ("gap", (0.30, 0.45, 0.25)),
    ("calm", (0.80, 0.15, 0.05)),
]


def cold_start_crowds(features: DataFrame, seed: int = 43) -> DataFrame:
    """Stand-in crowd labels drawn from rule-chosen priors with a per-row hashed uniform value."""
    rush_, rain, gap = F.col("rush_hour") == 1, F.col("is_rainy") == 1, F.col("bus_headway_gap") > 8
    conds = {"rush_rain": rush_ & rain, "rush_gap": rush_ & gap, "rush": rush_, "rain": rain, "gap": gap}
    pri = dict(CROWD_PRIORS)

    def pick(i):
        expr = F.lit(pri["calm"][i])
        for name in ["gap", "rain", "rush", "rush_gap", "rush_rain"]:
            expr = F.when(conds[name], F.lit(pri[name][i])).otherwise(expr)
        return expr

    u = (F.xxhash64(F.col("option_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    d = features.select("option_id", pick(0).alias("p_sea"), pick(1).alias("p_sda"), pick(2).alias("p_lsd"), u.alias("_u"))
    label = F.when(F.col("_u") < F.col("p_sea"), 0).when(F.col("_u") < F.col("p_sea") + F.col("p_sda"), 1).otherwise(2)
    return d.select("option_id", "p_sea", "p_sda", "p_lsd", label.cast("int").alias("label"))


def blend_training_rows(observed: DataFrame, cold_features: DataFrame, cold_labels: DataFrame, n: int = 500,
                        seed: int = 42) -> DataFrame:
    """All observed rows plus ``n`` cold-start rows picked by a stable hash order."""
    obs = observed.select(F.col("prediction_id").alias("row_id"), F.lit("observed").alias("source"), "features",
                          F.col("label").cast("double").alias("label"))
    cold = (cold_features.select("option_id", "features").join(cold_labels, on="option_id", how="inner")
            .withColumn("_h", F.xxhash64(F.col("option_id"), F.lit(seed)))
            .orderBy("_h", "option_id").limit(n)
            .select(F.col("option_id").alias("row_id"), F.lit("cold_start").alias("source"), "features",
                    F.col("label_min").cast("double").alias("label")))
    return obs.unionByName(cold)
