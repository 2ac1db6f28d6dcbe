"""Rail incidents: repeated alerts joined into one disruption each, and the journeys they hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.timefns import add_minutes
from wayfarer.operators.ranking import ALERT_WINDOW_MIN, BUFFER_MIN
from wayfarer.operators.snapshots import DAY_US

INCIDENT = ["affected_line", "began_at"]


def incidents(alerts: DataFrame, as_of: Column, gap_min: int = ALERT_WINDOW_MIN) -> DataFrame:
    """Runs of one line's heavy alerts, each less than ``gap_min`` minutes after the one before."""
    heavy = alerts.filter((F.col("severity") == "HEAVY") & (F.col("affected_line") != "") & (F.col("fetched_at") <= as_of))
    in_order = Window.partitionBy("affected_line").orderBy("fetched_at", "alert_id")
    quiet = F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(in_order))
    heavy = heavy.withColumn("_new", F.when(quiet < gap_min * 60_000_000, 0).otherwise(1))
    heavy = heavy.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return heavy.groupBy("affected_line", "_run").agg(
        F.min("fetched_at").alias("began_at"), F.max("fetched_at").alias("last_alert_at"), F.count("*").alias("alerts")).drop("_run")


def _days(since: Column, until: Column) -> Column:
    return F.explode(F.sequence(F.floor(F.unix_micros(since) / DAY_US), F.floor(F.unix_micros(until) / DAY_US)))


def incident_impact(found: DataFrame, events: DataFrame, options: DataFrame, legs: DataFrame) -> DataFrame:
    """Every incident with the route options, appointments and travellers that it hit.

    An option is hit if it rides the line while the incident lasts, from leaving to the
    planned arrival; an incident lasts until half an hour after its last alert.
    Journeys and incidents meet by line and day, and a pair that shares several days counts
    on the first. ``no_way_around`` counts appointments all of whose options were hit.
    """
    lines = legs.filter(F.col("mode").isin("MRT", "LRT")).select("option_id", F.col("service_no").alias("affected_line")).distinct()
    start = F.col("start_time")
    rides = options.select("option_id", "event_id", "total_duration_min").join(
        events.select("event_id", "user_id", "start_time"), "event_id").select(
        "option_id", "event_id", "user_id", add_minutes(start, -(F.col("total_duration_min") + BUFFER_MIN)).alias("_leave"),
        add_minutes(start, F.lit(-BUFFER_MIN)).alias("_arrive")).join(lines, "option_id")
    rides = rides.select("*", _days(F.col("_leave"), F.col("_arrive")).alias("_day"))
    until = add_minutes(F.col("last_alert_at"), F.lit(ALERT_WINDOW_MIN))
    lasting = found.select(*INCIDENT, until.alias("_until"), _days(F.col("began_at"), until).alias("_day"))
    first_day = F.floor(F.unix_micros(F.greatest("_leave", "began_at")) / DAY_US)
    hit = rides.join(lasting, ["affected_line", "_day"]).filter(
        (F.col("_leave") < F.col("_until")) & (F.col("_arrive") >= F.col("began_at")) & (F.col("_day") == first_day))
    offered = options.groupBy("event_id").agg(F.count("*").alias("_offered"))
    trips = hit.groupBy(*INCIDENT, "event_id", "user_id").agg(F.count("*").alias("_hit")).join(offered, "event_id")
    counts = trips.groupBy(*INCIDENT).agg(
        F.sum("_hit").alias("options_hit"), F.count("*").alias("appointments_hit"),
        F.count_distinct("user_id").alias("travellers_hit"), F.count_if(F.col("_hit") == F.col("_offered")).alias("no_way_around"))
    return found.join(counts, INCIDENT, "left").fillna(0, counts.columns[2:])
