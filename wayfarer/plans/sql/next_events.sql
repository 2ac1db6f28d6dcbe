-- Each user's earliest usable appointment after the clock.
SELECT user_id, event_id, start_time, title, location_raw, dest_lat, dest_lng FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time, event_id) AS rn
  FROM calendar_events
  WHERE start_time > TIMESTAMPTZ '2025-03-30 00:00:00+00'
    AND dest_lat BETWEEN 1.15 AND 1.47 AND dest_lng BETWEEN 103.6 AND 104.1
) WHERE rn = 1
