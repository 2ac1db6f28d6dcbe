-- Each user's origin: newest usable position fix, else the city centre.
WITH p AS (
  SELECT user_id, body, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads WHERE feed = 'position' AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
), f AS (
  SELECT user_id,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.lon') AS DOUBLE) END AS lon,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status
  FROM p WHERE rn = 1
), g AS (
  SELECT u.user_id, f.lat, f.lon,
         coalesce(f.status = 'success' AND f.lat BETWEEN 1.15 AND 1.47 AND f.lon BETWEEN 103.6 AND 104.1, false) AS ok
  FROM users u LEFT JOIN f ON f.user_id = u.user_id
)
SELECT user_id, CASE WHEN ok THEN lat ELSE 1.3521 END AS origin_lat, CASE WHEN ok THEN lon ELSE 103.8198 END AS origin_lng,
       CASE WHEN ok THEN 'position' ELSE 'fallback' END AS origin_source
FROM g
