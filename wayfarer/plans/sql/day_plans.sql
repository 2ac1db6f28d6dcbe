-- All coming appointments in order per traveller and local day, with route, leave time and clashes.
WITH r AS (
  SELECT e.option_id, e.event_id, total_duration_min, leave_by, x.reason
  FROM {{enriched_routes}} e JOIN {{explain_routes}} x ON x.option_id = e.option_id WHERE e.route_rank = 1
), j AS (
  SELECT c.event_id, c.user_id, CAST((c.start_time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS local_date, c.start_time,
         r.option_id, r.total_duration_min, r.leave_by, r.reason
  FROM calendar_events c LEFT JOIN r ON r.event_id = c.event_id
  WHERE c.start_time > TIMESTAMPTZ '2025-03-30 00:00:00+00'
), p AS (
  SELECT *, row_number() OVER d AS stop_no, lag(event_id) OVER d AS prev_event_id, lag(start_time) OVER d AS before
  FROM j WINDOW d AS (PARTITION BY user_id, local_date ORDER BY start_time, event_id)
)
SELECT * EXCLUDE (before), CASE WHEN before IS NULL THEN false WHEN before = start_time THEN true ELSE leave_by < before END AS clash
FROM p
