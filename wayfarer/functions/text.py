"""Text helpers and the fixed code tables of the domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends: spaces, tabs, carriage returns and newlines.
_EDGE_WS = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"


def strip_ws(col: Column) -> Column:
    """Like Python's str.strip() for ASCII white space (Spark's trim leaves tabs)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def normalise_name(col: Column) -> Column:
    return strip_ws(F.lower(col))


def plain_int(col: Column) -> Column:
    """Integers printed without grouping or decimals."""
    return col.cast("long").cast("string")


def lookup(mapping: dict[str, object], key: Column) -> Column:
    """Literal map lookup; null for unknown keys."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), key)


# Rail line codes and their display names.
RAIL_LINE_NAMES = {
    "EW": "East West Line",
    "NS": "North South Line",
    "NE": "Northeast Line",
    "CC": "Circle Line",
    "DT": "Downtown Line",
    "TE": "Thomson-East Coast Line",
    "CR": "Cross Island Line",
    "JR": "Jurong Region Line",
    "BP": "Bukit Panjang LRT",
    "SE": "Sengkang LRT",
    "PE": "Punggol LRT",
}

# Bus load codes and the crowd score the models use.
CROWD_SCORES = {"SEA": 0, "SDA": 1, "LSD": 2}
CROWD_LABELS = ["SEA", "SDA", "LSD"]

# Words that make a forecast rainy (matched in the lower-cased text).
RAIN_WORDS = ["rain", "shower", "thunder", "drizzle"]

# Itinerary modes from the routing service mapped to ours.
MODE_MAP = {"SUBWAY": "MRT", "RAIL": "MRT", "TRAM": "LRT"}

# Fixed headways (first and second departure, minutes) for rail modes.
RAIL_HEADWAYS = {"MRT": (4, 8), "LRT": (7, 14)}
