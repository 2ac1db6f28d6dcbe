"""Recommendations of the past, replayed with what was known then and held against what followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.timefns import add_minutes
from wayfarer.operators.outcomes import ANY_SERVICE_BUCKET_US
from wayfarer.operators.ranking import ALERT_WINDOW_MIN, BUFFER_MIN, ranked, with_reason
from wayfarer.operators.snapshots import asof_join


def routes_as_known(options: DataFrame, events: DataFrame, weather: DataFrame, alerts: DataFrame, lead_min: int) -> DataFrame:
    """Ranked options with reasons, as they stood ``lead_min`` minutes before each event's start.

    Every event has a clock of its own: its forecast and its alert are the newest fetched by then.
    """
    ev = events.select("event_id", "user_id", "start_time", F.col("nearest_weather_area").alias("area"),
                       add_minutes(F.col("start_time"), F.lit(-lead_min)).alias("_clock"))
    now = F.unix_micros("_clock")
    rain = asof_join(ev, weather, ["area"], "event_id", now, F.unix_micros("fetched_at"), ["is_rainy"],
                     right_order=[F.unix_micros("valid_start")]).select("event_id", F.col("_r.is_rainy").alias("_rainy"))
    # Alerts hold for the whole network: looked up once per distinct clock.
    clocks = ev.select(now.alias("_now"), F.lit(1).alias("_k")).distinct()
    heavy = alerts.filter(F.col("severity") == "HEAVY").withColumn("_k", F.lit(1))
    told = asof_join(clocks, heavy, ["_k"], "_now", F.col("_now"), F.unix_micros("fetched_at"), ["message", "fetched_at"],
                     right_order=[F.col("alert_id")], bucket=ANY_SERVICE_BUCKET_US)
    active = F.unix_micros("_r.fetched_at") > F.col("_now") - ALERT_WINDOW_MIN * 60_000_000
    told = told.select("_now", F.when(active, F.col("_r.message")).alias("alert_msg"))
    ev = ev.withColumn("_now", now).join(told, "_now", "left").join(rain, "event_id", "left")
    routes = options.drop("fetched_at").join(ev.withColumn("is_rainy", F.coalesce("_rainy", F.lit(False))), "event_id")
    return with_reason(ranked(routes))


def actual_minutes(predictions: DataFrame) -> DataFrame:
    """The newest known journey time of every option."""
    known = predictions.filter(F.col("actual_min").isNotNull() & F.col("option_id").isNotNull())
    return known.groupBy("option_id").agg(F.max_by("actual_min", F.struct("predicted_at", "prediction_id")).alias("actual_min"))


def backtest(options: DataFrame, events: DataFrame, weather: DataFrame, alerts: DataFrame, predictions: DataFrame,
             lead_min: int) -> DataFrame:
    """The option recommended for each event, and the best one by the journey times that followed.

    Events without any known journey time are left out. ``regret_min`` is what the
    recommended option took longer than the best; ``on_time`` tells whether leaving when
    told still met the start.
    """
    known = options.select("option_id", "event_id").join(actual_minutes(predictions), "option_id")
    best = known.groupBy("event_id").agg(F.min(F.struct("actual_min", "option_id")).alias("_best"))
    best = best.select("event_id", F.col("_best.option_id").alias("best_option_id"), F.col("_best.actual_min").alias("best_min"))
    events = events.join(best, "event_id", "left_semi")
    chosen = routes_as_known(options, events, weather, alerts, lead_min).filter("route_rank = 1")
    rows = chosen.join(best, "event_id").join(known.drop("event_id"), "option_id", "left")
    return rows.select(
        "event_id", "user_id", "option_id", "reason", F.col("total_duration_min").alias("planned_min"), "actual_min",
        "best_option_id", "best_min", (F.col("actual_min") - F.col("best_min")).alias("regret_min"),
        (F.col("actual_min") <= F.col("total_duration_min") + BUFFER_MIN).alias("on_time"))
