-- Rank-1 route of each user's earliest future appointment that has routes.
WITH x AS (
WITH r AS (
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
), m AS (
  SELECT *, min(total_duration_min) OVER (PARTITION BY event_id) AS min_dur,
            min(num_transfers) OVER (PARTITION BY event_id) AS min_tr,
            min(walk_distance_m) OVER (PARTITION BY event_id) AS min_walk,
            min(CASE WHEN fare > 0 THEN fare END) OVER (PARTITION BY event_id) AS min_fare
  FROM r
)
SELECT option_id, event_id, route_rank,
  CASE
    WHEN is_rainy AND walk_distance_m > 400 THEN '⚠ Rain — ' || walk_distance_m || 'm exposed walk'
    WHEN alert_msg IS NOT NULL THEN '⚠ Service disruption — check alternatives'
    WHEN num_transfers = 0 AND total_duration_min = min_dur THEN '✓ Fastest + direct (no transfers)'
    WHEN num_transfers = 0 THEN '✓ Direct — no transfers'
    WHEN total_duration_min = min_dur AND num_transfers = min_tr THEN '✓ Fastest + fewest transfers'
    WHEN total_duration_min = min_dur THEN '✓ Fastest (' || total_duration_min || ' min)'
    WHEN num_transfers = min_tr THEN '✓ Fewest transfers (' || num_transfers || ')'
    WHEN walk_distance_m = min_walk THEN '✓ Least walking (' || walk_distance_m || 'm)'
    WHEN fare > 0 AND fare = min_fare THEN '✓ Cheapest fare'
    ELSE '✓ Best overall'
  END AS reason
FROM m
), b AS (
  SELECT r.user_id, r.event_id, r.option_id, r.start_time, r.total_duration_min, r.walk_distance_m, r.num_transfers,
         r.fare, r.is_rainy, r.alert_msg, r.leave_by, r.estimated_arrival, x.reason,
         row_number() OVER (PARTITION BY r.user_id ORDER BY r.start_time, r.event_id) AS rn
  FROM (SELECT * FROM (WITH w AS (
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
FROM j)) r JOIN x ON x.option_id = r.option_id
  WHERE r.route_rank = 1 AND r.start_time > TIMESTAMPTZ '2025-03-30 00:00:00+00'
)
SELECT * EXCLUDE (rn) FROM b WHERE rn = 1
