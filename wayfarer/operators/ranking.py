"""Route ranking: the enriched route view, reason labels and the best route per user.

The plan is one sort-merge join of options to events on ``event_id`` followed
by windows partitioned on the same key, so the window reuses the join's
partitioning.  The latest forecast per area is one row per forecast area, which
Spark broadcasts while it is small; the network alert is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.text import plain_int
from wayfarer.functions.timefns import add_minutes
from wayfarer.operators.snapshots import latest_snapshot

ALERT_WINDOW_MIN = 30
BUFFER_MIN = 10
WET_WALK_M = 400


def active_alerts(alerts: DataFrame, as_of: Column, limit: int | None = None) -> DataFrame:
    """HEAVY alerts fetched in (as_of − 30 min, as_of], newest first, numbered alert_pos."""
    a = alerts.filter(
        (F.col("severity") == "HEAVY")
        & (F.col("fetched_at") > add_minutes(as_of, F.lit(-ALERT_WINDOW_MIN)))
        & (F.col("fetched_at") <= as_of)
    )
    w = Window.orderBy(F.col("fetched_at").desc(), F.col("alert_id").desc())
    # The window is global, but its input is only the alerts of a 30-minute slice.
    out = a.withColumn("alert_pos", F.row_number().over(w))
    if limit is not None:
        out = out.filter(F.col("alert_pos") <= limit)
    return out.select("alert_pos", "alert_id", "affected_line", "message", "fetched_at")


def network_alert_message(alerts: DataFrame, as_of: Column) -> Column:
    """The message of the newest active HEAVY alert (ties: larger alert_id), as a scalar."""
    a = alerts.filter(
        (F.col("severity") == "HEAVY")
        & (F.col("fetched_at") > add_minutes(as_of, F.lit(-ALERT_WINDOW_MIN)))
        & (F.col("fetched_at") <= as_of)
    )
    return a.agg(F.max_by("message", F.struct("fetched_at", "alert_id"))).scalar()


def latest_forecast_per_area(weather: DataFrame, as_of: Column) -> DataFrame:
    """Newest forecast per area (newest fetched_at, then latest valid_start); validity is not checked."""
    return latest_snapshot(
        weather.select("area", "forecast", "is_rainy", "valid_start", "fetched_at"),
        ["area"], [F.col("fetched_at"), F.col("valid_start")], as_of,
    )


def latest_weather_by_event(events: DataFrame, weather: DataFrame, as_of: Column) -> DataFrame:
    """Every event with its area's newest forecast; no area or no forecast reads as dry."""
    w = latest_forecast_per_area(weather, as_of)
    e = events.select("event_id", F.col("nearest_weather_area").alias("area"))
    j = e.join(w, on="area", how="left")
    return j.select("event_id", "area", "forecast", F.coalesce("is_rainy", F.lit(False)).alias("is_rainy"),
                    "valid_start", "fetched_at")


def enriched_routes(options: DataFrame, events: DataFrame, weather: DataFrame, alerts: DataFrame,
                    as_of: Column) -> DataFrame:
    """Every option of every known event with weather, the network alert, times and its rank."""
    ev = events.select("event_id", "user_id", "start_time", "nearest_weather_area")
    opt = options.select("option_id", "event_id", "total_duration_min", "walk_distance_m", "num_transfers", "fare")
    j = opt.join(ev, on="event_id", how="inner")
    wx = latest_forecast_per_area(weather, as_of).select(F.col("area").alias("nearest_weather_area"),
                                                          F.col("is_rainy").alias("_rainy"))
    j = j.join(wx, on="nearest_weather_area", how="left")
    j = j.withColumn("is_rainy", F.coalesce("_rainy", F.lit(False)))
    return ranked(j.withColumn("alert_msg", network_alert_message(alerts, as_of)))


def ranked(routes: DataFrame) -> DataFrame:
    """Options that know their event's start, rain and alert, with departure times and their rank in the event."""
    j = routes.withColumn("leave_by", add_minutes(F.col("start_time"), -(F.col("total_duration_min") + BUFFER_MIN)))
    j = j.withColumn("estimated_arrival", add_minutes(F.col("start_time"), F.lit(-BUFFER_MIN)))
    penalty = F.when(F.col("is_rainy") & (F.col("walk_distance_m") > WET_WALK_M), 1).otherwise(0)
    w = Window.partitionBy("event_id").orderBy(penalty, F.col("total_duration_min").asc_nulls_last(), "option_id")
    j = j.withColumn("route_rank", F.row_number().over(w))
    return j.select("option_id", "event_id", "user_id", "start_time", "total_duration_min", "walk_distance_m",
                    "num_transfers", "fare", "is_rainy", "alert_msg", "leave_by", "estimated_arrival", "route_rank")


def with_reason(routes: DataFrame) -> DataFrame:
    """Adds ``reason``: the first label that holds, comparing an option with its event's minima.

    Minima include rain-penalised options; comparisons with null are false.
    """
    w = Window.partitionBy("event_id")
    dur, tr, walk, fare = (F.col(c) for c in ("total_duration_min", "num_transfers", "walk_distance_m", "fare"))
    min_dur, min_tr, min_walk = F.min(dur).over(w), F.min(tr).over(w), F.min(walk).over(w)
    min_fare = F.min(F.when(fare > 0, fare)).over(w)
    is_min_dur = F.coalesce(dur == min_dur, F.lit(False))
    is_min_tr = F.coalesce(tr == min_tr, F.lit(False))
    direct = F.coalesce(tr == 0, F.lit(False))
    reason = (
        F.when(F.col("is_rainy") & F.coalesce(walk > WET_WALK_M, F.lit(False)),
               F.concat(F.lit("⚠ Rain — "), plain_int(walk), F.lit("m exposed walk")))
        .when(F.col("alert_msg").isNotNull(), F.lit("⚠ Service disruption — check alternatives"))
        .when(direct & is_min_dur, F.lit("✓ Fastest + direct (no transfers)"))
        .when(direct, F.lit("✓ Direct — no transfers"))
        .when(is_min_dur & is_min_tr, F.lit("✓ Fastest + fewest transfers"))
        .when(is_min_dur, F.concat(F.lit("✓ Fastest ("), plain_int(dur), F.lit(" min)")))
        .when(is_min_tr, F.concat(F.lit("✓ Fewest transfers ("), plain_int(tr), F.lit(")")))
        .when(F.coalesce(walk == min_walk, F.lit(False)),
              F.concat(F.lit("✓ Least walking ("), plain_int(walk), F.lit("m)")))
        .when(F.coalesce((fare > 0) & (fare == min_fare), F.lit(False)), F.lit("✓ Cheapest fare"))
        .otherwise(F.lit("✓ Best overall"))
    )
    return routes.withColumn("reason", reason)


def best_routes(routes_with_reason: DataFrame, as_of: Column, scope: str = "next") -> DataFrame:
    """The rank-1 option per event; for ``next``, only each user's earliest future event with routes."""
    cols = ["user_id", "event_id", "option_id", "start_time", "total_duration_min", "walk_distance_m",
            "num_transfers", "fare", "is_rainy", "alert_msg", "leave_by", "estimated_arrival", "reason"]
    top = routes_with_reason.filter(F.col("route_rank") == 1).select(*cols)
    if scope == "all":
        return top
    top = top.filter(F.col("start_time") > as_of)
    others = [c for c in cols if c != "user_id"]
    g = top.groupBy("user_id").agg(F.min_by(F.struct(*others), F.struct("start_time", "event_id")).alias("_b"))
    return g.select("user_id", *[F.col(f"_b.{c}").alias(c) for c in others])


def future_events(events: DataFrame, as_of: Column) -> DataFrame:
    """Events that start after ``as_of``; applied before ranking so the scan and join shrink."""
    return events.filter(F.col("start_time") > as_of)
