"""Itinerary operators: per-option summaries of legs.

All are keyed by ``option_id`` (a handful of legs each), so each is one
shuffle on that key, and window + aggregate steps share the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.text import RAIL_LINE_NAMES, lookup, plain_int

TRANSIT_MODES = ["BUS", "MRT", "LRT"]

RULE_NAMES = ["not_walk", "bus", "transit", "transit_service"]


def transit_rule(rule: str):
    """Predicate over a leg for one of the four first-leg rules."""
    return {
        "not_walk": lambda: F.col("mode") != "WALK",
        "bus": lambda: F.col("mode") == "BUS",
        "transit": lambda: F.col("mode").isin(*TRANSIT_MODES),
        "transit_service": lambda: F.col("mode").isin(*TRANSIT_MODES) & (F.col("service_no") != ""),
    }[rule]()


def first_transit_legs(legs: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Per option and rule, the matching leg with the lowest leg_sequence."""
    rules = rules or RULE_NAMES
    tagged = legs.select(
        "option_id", "leg_id", "leg_sequence", "mode", "service_no", "to_name",
        F.array_compact(F.array(*[F.when(transit_rule(r), F.lit(r)) for r in rules])).alias("_rules"),
    )
    ex = tagged.select("*", F.explode("_rules").alias("rule")).drop("_rules")
    g = ex.groupBy("option_id", "rule").agg(
        F.min_by(F.struct("leg_id", "leg_sequence", "mode", "service_no", "to_name"),
                 F.struct("leg_sequence", "leg_id")).alias("_l"))
    return g.select("option_id", "rule", "_l.leg_id", "_l.leg_sequence", "_l.mode", "_l.service_no", "_l.to_name")


def first_leg(legs: DataFrame, rule: str) -> DataFrame:
    """The first leg of each option under one rule."""
    return first_transit_legs(legs, [rule]).drop("rule")


def walking_minutes(options: DataFrame, legs: DataFrame) -> DataFrame:
    """Total WALK minutes per option, 0 without walking legs."""
    w = legs.filter(F.col("mode") == "WALK").groupBy("option_id").agg(F.sum("duration_min").alias("walk_min"))
    return (options.select("option_id").join(w, on="option_id", how="left")
            .select("option_id", F.coalesce("walk_min", F.lit(0)).cast("long").alias("walk_min")))


def route_modes(legs: DataFrame) -> DataFrame:
    """Mode label, rail label and walk-only flag from each option's set of leg modes."""
    g = legs.groupBy("option_id").agg(
        F.bool_or(F.col("mode") == "MRT").alias("_mrt"),
        F.bool_or(F.col("mode") == "LRT").alias("_lrt"),
        F.bool_or(F.col("mode") == "BUS").alias("_bus"),
        F.bool_and(F.coalesce(F.col("mode") == "WALK", F.lit(False))).alias("is_walk_only"),
    )
    rail = (F.when(F.col("_mrt") & F.col("_lrt"), F.lit("MRT and LRT"))
            .when(F.col("_mrt"), F.lit("MRT")).when(F.col("_lrt"), F.lit("LRT")))
    rail_label = (F.when(F.col("_mrt") & F.col("_lrt"), F.lit("MRT/LRT"))
                  .when(F.col("_mrt"), F.lit("MRT")).when(F.col("_lrt"), F.lit("LRT")))
    mode_label = (F.when(rail.isNotNull() & F.col("_bus"), F.concat(F.lit("Bus + "), rail))
                  .when(rail.isNotNull(), rail)
                  .when(F.col("_bus"), F.lit("Direct Bus"))
                  .otherwise(F.lit("Walk")))
    return g.select("option_id", mode_label.alias("mode_label"), rail_label.alias("rail_label"), "is_walk_only")


def merge_rail_legs(legs: DataFrame) -> DataFrame:
    """Gaps and islands: each run of consecutive MRT/LRT legs becomes one segment.

    WALK and BUS legs stay single segments; a leg of any other mode ends a run
    and yields no segment.  Segments are numbered from 1 per option.
    """
    w = Window.partitionBy("option_id").orderBy("leg_sequence", "leg_id")
    is_rail = F.col("mode").isin("MRT", "LRT")
    l = legs.select("option_id", "leg_id", "leg_sequence", "mode", "service_no", "duration_min", "num_stops")
    l = l.withColumn("_rail", F.coalesce(is_rail, F.lit(False)))
    l = l.withColumn("_prev_rail", F.coalesce(F.lag("_rail").over(w), F.lit(False)))
    l = l.withColumn("_start", F.when(F.col("_rail") & F.col("_prev_rail"), 0).otherwise(1))
    l = l.withColumn("_seg", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    kept = l.filter(F.col("mode").isin("WALK", "BUS", "MRT", "LRT"))
    g = kept.groupBy("option_id", "_seg").agg(
        F.bool_or(F.col("mode") == "MRT").alias("_m"),
        F.bool_or(F.col("mode") == "LRT").alias("_l"),
        F.min_by(F.struct("mode", "service_no", "num_stops"), "leg_sequence").alias("_first"),
        F.sum("duration_min").alias("duration_min"),
    )
    mode = (F.when(F.col("_m") & F.col("_l"), F.lit("MRT+LRT")).when(F.col("_m"), F.lit("MRT"))
            .when(F.col("_l"), F.lit("LRT")).otherwise(F.col("_first.mode")))
    num_stops = F.when(F.col("_m") | F.col("_l"), F.lit(None).cast("int")).otherwise(F.col("_first.num_stops"))
    g = g.select("option_id", "_seg", mode.alias("mode"), F.col("_first.service_no").alias("service_no"),
                 F.col("duration_min").cast("int").alias("duration_min"), num_stops.alias("num_stops"))
    ws = Window.partitionBy("option_id").orderBy("_seg")
    return g.withColumn("segment_no", F.row_number().over(ws)).select(
        "option_id", "segment_no", "mode", "service_no", "duration_min", "num_stops")


def segment_token():
    d = plain_int(F.col("duration_min"))
    svc_or_mode = F.when(F.coalesce(F.col("service_no"), F.lit("")) == "", F.col("mode")).otherwise(F.col("service_no"))
    stops = F.when(F.col("num_stops").isNotNull() & (F.col("num_stops") != 0),
                   F.concat(F.lit("/"), plain_int(F.col("num_stops")), F.lit("st"))).otherwise(F.lit(""))
    return (
        F.when(F.col("mode") == "WALK", F.concat(F.lit("🚶 "), d, F.lit("m")))
        .when(F.col("mode") == "BUS", F.concat(F.lit("🚌 "), F.coalesce(F.col("service_no"), F.lit("")), F.lit(" "), d,
                                               F.lit("m"), stops))
        .when(F.col("mode") == "MRT", F.concat(F.lit("🚇 "), svc_or_mode, F.lit(" "), d, F.lit("m")))
        .when(F.col("mode") == "LRT", F.concat(F.lit("🚈 "), svc_or_mode, F.lit(" "), d, F.lit("m")))
        .when(F.col("mode") == "MRT+LRT", F.concat(F.lit("🚇🚈 MRT+LRT "), d, F.lit("m")))
    )


def itinerary_summaries(options: DataFrame, legs: DataFrame) -> DataFrame:
    """One compact line per option from its merged segments; '(no legs)' without any."""
    seg = merge_rail_legs(legs).select("option_id", F.struct("segment_no", segment_token().alias("t")).alias("_s"))
    g = seg.groupBy("option_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_s")), lambda x: x["t"]), " → ").alias("summary"))
    return (options.select("option_id").join(g, on="option_id", how="left")
            .select("option_id", F.coalesce("summary", F.lit("(no legs)")).alias("summary")))


def journey_steps(legs: DataFrame) -> DataFrame:
    """Every leg with a display name: rail line names for MRT codes, else service, else mode."""
    svc = F.col("service_no")
    has_svc = F.coalesce(svc != "", F.lit(False))
    display = (F.when(F.col("mode") == "MRT",
                      F.coalesce(lookup(RAIL_LINE_NAMES, svc), F.when(has_svc, svc), F.lit("MRT")))
               .otherwise(F.when(has_svc, svc).otherwise(F.col("mode"))))
    return legs.select("leg_id", "option_id", "leg_sequence", "mode", display.alias("display_name"), "from_name",
                       "to_name", "duration_min", "num_stops")
