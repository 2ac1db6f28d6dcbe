-- A row whenever a user's appointment key appears, changes or disappears.
WITH s AS (SELECT * FROM {{_tick_keys}}),
c AS (
  SELECT *, CASE
    WHEN k_event IS NOT NULL AND p_event IS NULL THEN 'appeared'
    WHEN k_event IS NULL AND p_event IS NOT NULL THEN 'disappeared'
    WHEN k_event IS NOT NULL AND p_event IS NOT NULL AND NOT (k_event IS NOT DISTINCT FROM p_event
         AND k_lat IS NOT DISTINCT FROM p_lat AND k_lng IS NOT DISTINCT FROM p_lng) THEN 'changed' END AS change
  FROM s
)
SELECT user_id, observed_at, change, k_event AS event_id, k_lat AS dest_lat, k_lng AS dest_lng, p_event AS prev_event_id
FROM c WHERE change IS NOT NULL
