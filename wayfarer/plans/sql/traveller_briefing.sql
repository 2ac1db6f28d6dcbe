-- Where each traveller goes next, and how long until leaving.
WITH p AS (
  SELECT option_id, arg_max({'m': predicted_min, 'c': predicted_crowd}, (predicted_at, prediction_id)) AS told
  FROM predictions WHERE option_id IS NOT NULL AND predicted_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00' GROUP BY option_id
), j AS (
  SELECT u.user_id, b.option_id, r.*, l.next_mins, l.load, p.told,
         coalesce(b.event_id, n.event_id, d.event_id) AS trip,
         coalesce(b.start_time, n.start_time, d.start_time) AS start_time,
         CASE WHEN b.event_id IS NOT NULL THEN e.location_raw WHEN n.event_id IS NOT NULL THEN n.location_raw
              ELSE d.location_raw END AS location_raw,
         CAST(trunc((epoch_us(b.leave_by) - epoch_us(TIMESTAMPTZ '2025-03-30 00:00:00+00')) / 60000000) AS INT) AS minutes_to_leave
  FROM users u
  LEFT JOIN {{best_routes}} b ON b.user_id = u.user_id
  LEFT JOIN calendar_events e ON e.event_id = b.event_id
  LEFT JOIN {{build_recommendations}} r ON r.event_id = b.event_id
  LEFT JOIN {{live_departures}} l ON l.event_id = b.event_id
  LEFT JOIN p ON p.option_id = b.option_id
  LEFT JOIN {{next_events}} n ON n.user_id = u.user_id
  LEFT JOIN {{default_destinations}} d ON d.user_id = u.user_id
)
SELECT user_id,
  CASE WHEN minutes_to_leave > 0 THEN 'leave_later' WHEN option_id IS NOT NULL THEN 'overdue'
       WHEN trip IS NOT NULL THEN 'no_route' ELSE 'no_trip' END AS state,
  trip AS event_id, start_time, location_raw, option_id, recommended_mode, total_duration_min, leave_by, minutes_to_leave,
  next_mins, load, weather_warning, disruption_warning, reason, told.m AS predicted_min, told.c AS predicted_crowd
FROM j
