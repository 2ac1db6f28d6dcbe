"""What lies ahead: each traveller's coming days, and the passengers that recommended trips put on each service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.timefns import add_minutes, local_date

SLOT_S = 1800


def day_plans(events: DataFrame, best: DataFrame) -> DataFrame:
    """Appointments in order within each user's local days, with the best route and clashes.

    A trip clashes when it must leave before the appointment ahead of it has started, or
    when both start together. Appointments without a route are kept.
    """
    route = best.select("event_id", "option_id", "total_duration_min", "leave_by", "reason")
    j = events.select("event_id", "user_id", "start_time", local_date(F.col("start_time")).alias("local_date"))
    day = Window.partitionBy("user_id", "local_date").orderBy("start_time", "event_id")
    j = j.join(route, "event_id", "left").withColumns({
        "stop_no": F.row_number().over(day), "prev_event_id": F.lag("event_id").over(day), "_prev": F.lag("start_time").over(day)})
    clash = F.when(F.col("_prev").isNull(), False).when(F.col("start_time") == F.col("_prev"), True).otherwise(
        F.col("leave_by") < F.col("_prev"))
    return j.select("event_id", "user_id", "local_date", "stop_no", "start_time", "option_id", "total_duration_min", "leave_by",
                    "reason", "prev_event_id", clash.alias("clash"))


def _slot(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / SLOT_S)


def planned_ridership(trips: DataFrame, legs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Boardings and travellers per service and half hour, beside how often its buses are full then.

    ``trips`` are recommended routes. A leg is boarded once the legs before it are done.
    ``full_share`` compares the same half hour of any day; repeated polls count once.
    """
    earlier = Window.partitionBy("option_id").orderBy("leg_sequence").rangeBetween(Window.unboundedPreceding, -1)
    steps = legs.join(trips, "option_id", "left_semi").select(
        "option_id", "mode", "service_no", F.coalesce(F.sum("duration_min").over(earlier), F.lit(0)).alias("_after"))
    rides = steps.filter(F.col("mode").isin("BUS", "MRT", "LRT") & (F.col("service_no") != "")).join(
        trips.select("option_id", "user_id", "leave_by"), "option_id")
    rides = rides.withColumn("_slot", _slot(add_minutes(F.col("leave_by"), F.col("_after"))))
    planned = rides.groupBy("mode", "service_no", "_slot").agg(
        F.count("*").alias("boardings"), F.count_distinct("user_id").alias("travellers"))
    half_hour = F.pmod(F.col("_slot"), F.lit(86400 // SLOT_S)).alias("_half_hour")
    seen = arrivals.filter(F.col("load") != "").distinct().withColumn("_slot", _slot(F.col("fetched_at")))
    full = seen.groupBy("service_no", half_hour).agg(F.avg((F.col("load") == "LSD").cast("double")).alias("full_share"))
    planned = planned.withColumn("_half_hour", half_hour).join(full.withColumn("mode", F.lit("BUS")), ["mode", "service_no", "_half_hour"], "left")
    return planned.select("mode", "service_no", F.timestamp_seconds(F.col("_slot") * SLOT_S).alias("slot_start"), "boardings",
                          "travellers", "full_share")
