"""Stored tables: their current schemas, keys and how to read them from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()
FARE = T.DecimalType(4, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", L), ("home_address", S), ("work_address", S)),
    "calendar_events": _schema(
        ("event_id", S), ("user_id", L), ("title", S), ("start_time", TS), ("location_raw", S),
        ("dest_lat", D), ("dest_lng", D), ("nearest_weather_area", S), ("ingested_at", TS),
    ),
    "route_options": _schema(
        ("option_id", S), ("event_id", S), ("total_duration_min", I), ("walk_distance_m", I),
        ("num_transfers", I), ("fare", FARE), ("fetched_at", TS),
    ),
    "route_legs": _schema(
        ("leg_id", S), ("option_id", S), ("leg_sequence", I), ("mode", S), ("service_no", S),
        ("from_name", S), ("to_name", S), ("duration_min", I), ("distance_m", I), ("num_stops", I),
        ("fetched_at", TS),
    ),
    "bus_stops": _schema(
        ("BusStopCode", S), ("Description", S), ("Latitude", D), ("Longitude", D), ("catalog_pos", L),
    ),
    "bus_arrivals": _schema(
        ("bus_stop_code", S), ("service_no", S), ("next_bus_mins", I), ("next_bus2_mins", I),
        ("load", S), ("fetched_at", TS),
    ),
    "train_alerts": _schema(
        ("alert_id", S), ("affected_line", S), ("message", S), ("severity", S), ("fetched_at", TS),
    ),
    "weather_forecast": _schema(
        ("area", S), ("forecast", S), ("is_rainy", B), ("valid_start", TS), ("valid_end", TS), ("fetched_at", TS),
    ),
    "recommendations": _schema(
        ("event_id", S), ("recommended_mode", S), ("total_duration_min", I), ("leave_by", TS),
        ("estimated_arrival", TS), ("weather_warning", S), ("disruption_warning", S), ("reason", S),
        ("created_at", TS),
    ),
    "predictions": _schema(
        ("prediction_id", S), ("event_id", S), ("predicted_min", I), ("actual_min", I), ("model_version", S),
        ("mae_7day", D), ("predicted_at", TS), ("predicted_crowd", S), ("actual_crowd", S), ("option_id", S),
        ("boarding_stop_code", S), ("alighting_stop_code", S), ("transit_service_no", S),
    ),
    "pipeline_runs": _schema(
        ("run_id", S), ("source", S), ("rows_upserted", I), ("duration_ms", I), ("status", S),
        ("error_msg", S), ("ran_at", TS),
    ),
    "payloads": _schema(
        ("feed", S), ("user_id", L), ("event_id", S), ("request_key", S), ("fetched_at", TS),
        ("landed_at", TS), ("http_status", I), ("body", S),
    ),
    "alighting_polls": _schema(
        ("bus_stop_code", S), ("service_no", S), ("polled_at", TS), ("http_status", I), ("estimated_arrival", TS),
    ),
    "observations": _schema(
        ("user_id", L), ("observed_at", TS), ("event_id", S), ("dest_lat", D), ("dest_lng", D),
        ("leave_by", TS), ("start_time", TS), ("estimated_arrival", TS),
    ),
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "users": ["user_id"],
    "calendar_events": ["event_id"],
    "route_options": ["option_id"],
    "route_legs": ["leg_id"],
    "weather_forecast": ["area", "valid_start", "fetched_at"],
    "bus_arrivals": ["bus_stop_code", "service_no", "fetched_at"],
    "train_alerts": ["alert_id"],
    "predictions": ["prediction_id"],
    "pipeline_runs": ["run_id"],
    "recommendations": ["event_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table, projected onto its current schema.

    Columns come back in schema order with schema types, so later operators
    can rely on names and types; Parquet column pruning still applies because
    the projection is a plain ``select``.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    from wayfarer.operators.upkeep import conform_schema

    return conform_schema(df, schema)


class Tables:
    """Lazy accessor for the stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same folder with some tables replaced, e.g. by freshly written versions."""
        return Tables(self.spark, self.root, {**self._cache, **tables})

    def given(self, name: str) -> DataFrame | None:
        """A table that was put in place of a stored one, or None."""
        return self._cache.get(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "replaced"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
