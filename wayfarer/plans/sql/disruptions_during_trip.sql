-- Heavy alerts on the first rail line of each trip, half an hour before start to planned end.
WITH fl AS (
  SELECT option_id, mode, service_no FROM {{first_transit_legs}}
  WHERE rule = 'transit' AND mode IN ('MRT', 'LRT') AND service_no <> ''
), trips AS (
  SELECT p.prediction_id, fl.service_no AS line, e.start_time,
         coalesce(CASE WHEN o.total_duration_min <> 0 THEN o.total_duration_min END, 30) AS d
  FROM predictions p JOIN route_options o ON o.option_id = p.option_id
  JOIN fl ON fl.option_id = p.option_id JOIN calendar_events e ON e.event_id = p.event_id
)
SELECT t.prediction_id, t.line, count(a.alert_id)::BIGINT AS heavy_alerts
FROM trips t LEFT JOIN train_alerts a ON a.severity = 'HEAVY' AND a.affected_line = t.line
  AND a.fetched_at BETWEEN t.start_time - INTERVAL 30 MINUTE AND t.start_time + t.d * INTERVAL 1 MINUTE
GROUP BY t.prediction_id, t.line
