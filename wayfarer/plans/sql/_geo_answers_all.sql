-- Top hit of each search term's newest answered geocoder response, over all landed responses.
WITH ans AS (
  SELECT request_key AS term, body,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads WHERE feed = 'geocode' AND http_status = 200 AND request_key IS NOT NULL
)
SELECT term,
       CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.results[0].LATITUDE')) AS DOUBLE) END AS lat,
       CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.results[0].LONGITUDE')) AS DOUBLE) END AS lng
FROM ans WHERE rn = 1
