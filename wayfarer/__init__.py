"""wayfarer: commute analytics for many travellers at once, on Spark.

Landed calendar, itinerary, bus-arrival, rail-alert, weather, position and
wearable feeds become ranked route recommendations, departure times,
journey-time and crowd predictions, and outcome backfills.  Every operator
is a ``DataFrame -> DataFrame`` function; the jobs in :mod:`wayfarer.plans.jobs`
read the stored tables from a folder and compose them.
"""

from wayfarer.session import build_session, ensure_utc, work_dir

__all__ = ["build_session", "ensure_utc", "work_dir"]
