-- Future appointments other than each user's active one, with what the purge removes.
WITH act AS (SELECT user_id, event_id AS active FROM {{next_events}}),
stale AS (
  SELECT e.event_id, e.user_id FROM calendar_events e JOIN act ON act.user_id = e.user_id
  WHERE e.start_time > TIMESTAMPTZ '2025-03-30 00:00:00+00' AND e.event_id <> act.active
), o AS (
  SELECT o.event_id, o.option_id, (SELECT count(*) FROM route_legs l WHERE l.option_id = o.option_id) AS n_legs
  FROM route_options o WHERE o.event_id IN (SELECT event_id FROM stale)
)
SELECT s.event_id, s.user_id, count(o.option_id)::BIGINT AS options_removed, coalesce(sum(o.n_legs), 0)::BIGINT AS legs_removed
FROM stale s LEFT JOIN o ON o.event_id = s.event_id GROUP BY s.event_id, s.user_id
