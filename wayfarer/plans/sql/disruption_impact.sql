-- Rail incidents and the journeys, appointments and travellers each one hit.
WITH a AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w >= INTERVAL 30 MINUTE, true) AS is_new
  FROM train_alerts
  WHERE severity = 'HEAVY' AND affected_line <> '' AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
  WINDOW w AS (PARTITION BY affected_line ORDER BY fetched_at, alert_id)
), r AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY affected_line ORDER BY fetched_at, alert_id) AS run FROM a
), i AS (
  SELECT affected_line, min(fetched_at) AS began_at, max(fetched_at) AS last_alert_at, count(*) AS alerts
  FROM r GROUP BY affected_line, run
), h AS (
  SELECT DISTINCT i.affected_line, i.began_at, o.option_id, o.event_id, e.user_id
  FROM i JOIN route_legs l ON l.service_no = i.affected_line AND l.mode IN ('MRT', 'LRT')
  JOIN route_options o ON o.option_id = l.option_id
  JOIN calendar_events e ON e.event_id = o.event_id
  WHERE e.start_time - (o.total_duration_min + 10) * INTERVAL 1 MINUTE < i.last_alert_at + INTERVAL 30 MINUTE
    AND e.start_time - INTERVAL 10 MINUTE >= i.began_at
), o AS (
  SELECT event_id, count(*) AS offered FROM route_options GROUP BY event_id
), n AS (
  SELECT affected_line, began_at, event_id, user_id, count(*) AS hit, count(*) = any_value(offered) AS stuck
  FROM h JOIN o USING (event_id) GROUP BY affected_line, began_at, event_id, user_id
)
SELECT i.affected_line, i.began_at, any_value(last_alert_at) AS last_alert_at, any_value(alerts) AS alerts,
  coalesce(sum(hit), 0) AS options_hit, count(n.event_id) AS appointments_hit,
  count(DISTINCT user_id) AS travellers_hit, count(*) FILTER (WHERE stuck) AS no_way_around
FROM i LEFT JOIN n ON n.affected_line = i.affected_line AND n.began_at = i.began_at
GROUP BY i.affected_line, i.began_at
