-- Home and work addresses resolved by the first search term whose top hit is in the service area.
WITH addr_input AS (SELECT home_address AS address FROM users UNION ALL SELECT work_address FROM users),
ans AS (
  SELECT request_key AS term, body,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads WHERE feed = 'geocode' AND http_status = 200 AND request_key IS NOT NULL
    AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
), geo_answers AS (
  SELECT term,
         CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.results[0].LATITUDE')) AS DOUBLE) END AS lat,
         CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.results[0].LONGITUDE')) AS DOUBLE) END AS lng
  FROM ans WHERE rn = 1
)
SELECT * FROM {{_geocode}}
