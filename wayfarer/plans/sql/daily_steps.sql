-- Steps per user and local day from the newest sample array of that day.
WITH p AS (
  SELECT user_id, request_key, body,
         row_number() OVER (PARTITION BY user_id, request_key ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads
  WHERE feed = 'steps' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
), e AS (
  SELECT user_id, request_key, json_extract(body, '$[*].steps') AS s FROM p WHERE rn = 1
)
SELECT user_id, TRY_CAST(request_key AS DATE) AS day,
       coalesce((SELECT sum(TRY_CAST(TRY_CAST(x AS VARCHAR) AS DOUBLE)::BIGINT) FROM unnest(s) AS t(x)), 0)::BIGINT AS steps
FROM e WHERE TRY_CAST(request_key AS DATE) IS NOT NULL
