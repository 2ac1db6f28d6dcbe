"""Great-circle distance and the service-area box, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Service area: latitude and longitude bounds of the city, inclusive.
LAT_MIN, LAT_MAX = 1.15, 1.47
LNG_MIN, LNG_MAX = 103.6, 104.1

# Fallback origin when no usable position fix exists (city centre).
FALLBACK_LAT, FALLBACK_LNG = 1.3521, 103.8198


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in metres: 2R·atan2(√a, √(1−a))."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def within_bounds(lat: Column, lng: Column) -> Column:
    """True only for non-null points inside the service area (bounds inclusive)."""
    return (
        lat.isNotNull() & lng.isNotNull()
        & lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)
    )
