-- Each appointment with the newest forecast of its area; missing reads as dry.
WITH w AS (
  SELECT area, forecast, is_rainy, valid_start, fetched_at,
         row_number() OVER (PARTITION BY area ORDER BY fetched_at DESC, valid_start DESC) AS rn
  FROM weather_forecast WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
)
SELECT e.event_id, e.nearest_weather_area AS area, w.forecast, coalesce(w.is_rainy, false) AS is_rainy, w.valid_start, w.fetched_at
FROM calendar_events e LEFT JOIN w ON w.area = e.nearest_weather_area AND w.rn = 1
