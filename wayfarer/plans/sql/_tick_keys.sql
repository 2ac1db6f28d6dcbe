-- Distinct tracking ticks with their key and the previous tick's key per user.
WITH d AS (
  SELECT DISTINCT user_id, observed_at, event_id, dest_lat, dest_lng FROM observations
), k AS (
  SELECT user_id, observed_at, event_id AS k_event,
         CASE WHEN event_id IS NOT NULL THEN round(dest_lat, 4) END AS k_lat,
         CASE WHEN event_id IS NOT NULL THEN round(dest_lng, 4) END AS k_lng
  FROM d
)
SELECT *, lag(k_event) OVER w AS p_event, lag(k_lat) OVER w AS p_lat, lag(k_lng) OVER w AS p_lng,
       row_number() OVER w AS ord
FROM k WINDOW w AS (PARTITION BY user_id ORDER BY observed_at)
