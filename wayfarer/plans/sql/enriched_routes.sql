-- Ranked options with weather, network alert and departure times.
WITH w AS (
  SELECT area, is_rainy,
         row_number() OVER (PARTITION BY area ORDER BY fetched_at DESC, valid_start DESC) AS rn
  FROM weather_forecast WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
), a AS (
  SELECT message FROM train_alerts
  WHERE severity = 'HEAVY'
    AND fetched_at > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 30 MINUTE
    AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
  ORDER BY fetched_at DESC, alert_id DESC LIMIT 1
), j AS (
  SELECT o.option_id, o.event_id, e.user_id, e.start_time, o.total_duration_min, o.walk_distance_m,
         o.num_transfers, o.fare, coalesce(w.is_rainy, false) AS is_rainy, (SELECT message FROM a) AS alert_msg,
         e.start_time - (o.total_duration_min + 10) * INTERVAL 1 MINUTE AS leave_by,
         e.start_time - INTERVAL 10 MINUTE AS estimated_arrival
  FROM route_options o JOIN calendar_events e ON e.event_id = o.event_id
  LEFT JOIN w ON w.area = e.nearest_weather_area AND w.rn = 1
)
SELECT *, CAST(row_number() OVER (PARTITION BY event_id ORDER BY
            CASE WHEN is_rainy AND walk_distance_m > 400 THEN 1 ELSE 0 END, total_duration_min, option_id) AS INTEGER) AS route_rank
FROM j
