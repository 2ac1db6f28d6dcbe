-- Confirmation on the sixth consecutive tick of a run with one non-empty key.
WITH s AS (SELECT * FROM {{_tick_keys}}),
r AS (
  SELECT *, CASE WHEN k_event IS NOT NULL AND NOT (k_event IS NOT DISTINCT FROM p_event
              AND k_lat IS NOT DISTINCT FROM p_lat AND k_lng IS NOT DISTINCT FROM p_lng) THEN ord END AS start_ord
  FROM s
), g AS (
  SELECT *, max(start_ord) OVER (PARTITION BY user_id ORDER BY observed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM r
)
SELECT user_id, observed_at AS confirmed_at, k_event AS event_id, k_lat AS dest_lat, k_lng AS dest_lng
FROM g WHERE k_event IS NOT NULL AND ord - run_start = 5
