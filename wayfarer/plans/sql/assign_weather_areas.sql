-- Nearest forecast area of every destination, from the newest forecast poll's area list.
WITH p AS (
  SELECT body FROM payloads
  WHERE feed = 'weather' AND http_status = 200 AND json_valid(body) AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
  ORDER BY fetched_at DESC, landed_at DESC LIMIT 1
), meta AS (SELECT json_extract(body, '$.area_metadata[*]') AS m FROM p),
areas AS (
  SELECT i - 1 AS pos, json_extract_string(m[i], '$.name') AS area,
         TRY_CAST(json_extract(m[i], '$.label_location.latitude') AS DOUBLE) AS alat,
         TRY_CAST(json_extract(m[i], '$.label_location.longitude') AS DOUBLE) AS alng
  FROM meta, LATERAL (SELECT unnest(generate_series(1, len(m))) AS i)
), ok AS (SELECT * FROM areas WHERE alat IS NOT NULL AND alng IS NOT NULL AND alat <> 0 AND alng <> 0),
d AS (
  SELECT e.event_id, ok.area, ok.pos,
         2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_m
  FROM calendar_events e CROSS JOIN ok,
  LATERAL (SELECT pow(sin(radians(ok.alat - e.dest_lat) / 2), 2)
                  + cos(radians(e.dest_lat)) * cos(radians(ok.alat)) * pow(sin(radians(ok.alng - e.dest_lng) / 2), 2) AS a)
  WHERE e.dest_lat IS NOT NULL AND e.dest_lng IS NOT NULL
)
SELECT event_id, area AS nearest_weather_area, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY distance_m, pos) AS rn FROM d) WHERE rn = 1
