-- Recommended routes an hour before each past appointment against the journey times that followed.
WITH k AS (
  SELECT o.event_id, o.option_id, arg_max(p.actual_min, (p.predicted_at, p.prediction_id)) AS actual_min
  FROM route_options o JOIN predictions p ON p.option_id = o.option_id WHERE p.actual_min IS NOT NULL GROUP BY ALL
), b AS (
  SELECT event_id, arg_min(option_id, (actual_min, option_id)) AS best_option_id, min(actual_min) AS best_min FROM k GROUP BY event_id
), e AS (
  SELECT *, start_time - INTERVAL 60 MINUTE AS clock FROM calendar_events JOIN b USING (event_id)
  WHERE start_time < TIMESTAMPTZ '2025-03-30 00:00:00+00'
), w AS (
  SELECT e.event_id, arg_max(f.is_rainy, (f.fetched_at, f.valid_start)) AS is_rainy
  FROM e JOIN weather_forecast f ON f.area = e.nearest_weather_area AND f.fetched_at <= e.clock GROUP BY e.event_id
), a AS (
  SELECT e.event_id, arg_max(t.message, (t.fetched_at, t.alert_id)) AS alert_msg
  FROM e JOIN train_alerts t ON t.severity = 'HEAVY' AND t.fetched_at <= e.clock AND t.fetched_at > e.clock - INTERVAL 30 MINUTE
  GROUP BY e.event_id
), r AS (
  SELECT o.*, e.user_id, best_option_id, best_min, coalesce(w.is_rainy, false) AS is_rainy, alert_msg,
         min(total_duration_min) OVER v AS min_dur, min(num_transfers) OVER v AS min_tr, min(walk_distance_m) OVER v AS min_walk,
         min(CASE WHEN fare > 0 THEN fare END) OVER v AS min_fare
  FROM route_options o JOIN e USING (event_id) LEFT JOIN w USING (event_id) LEFT JOIN a USING (event_id)
  WINDOW v AS (PARTITION BY event_id)
), c AS (
  SELECT *, CASE
    WHEN is_rainy AND walk_distance_m > 400 THEN '⚠ Rain — ' || walk_distance_m || 'm exposed walk'
    WHEN alert_msg IS NOT NULL THEN '⚠ Service disruption — check alternatives'
    WHEN num_transfers = 0 AND total_duration_min = min_dur THEN '✓ Fastest + direct (no transfers)'
    WHEN num_transfers = 0 THEN '✓ Direct — no transfers'
    WHEN total_duration_min = min_dur AND num_transfers = min_tr THEN '✓ Fastest + fewest transfers'
    WHEN total_duration_min = min_dur THEN '✓ Fastest (' || total_duration_min || ' min)'
    WHEN num_transfers = min_tr THEN '✓ Fewest transfers (' || num_transfers || ')'
    WHEN walk_distance_m = min_walk THEN '✓ Least walking (' || walk_distance_m || 'm)'
    WHEN fare > 0 AND fare = min_fare THEN '✓ Cheapest fare'
    ELSE '✓ Best overall' END AS reason
  FROM r
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY
    CASE WHEN is_rainy AND walk_distance_m > 400 THEN 1 ELSE 0 END, total_duration_min, option_id) = 1
)
SELECT c.event_id, user_id, c.option_id, reason, total_duration_min AS planned_min, actual_min, best_option_id, best_min,
       actual_min - best_min AS regret_min, actual_min <= total_duration_min + 10 AS on_time
FROM c LEFT JOIN k ON k.option_id = c.option_id
