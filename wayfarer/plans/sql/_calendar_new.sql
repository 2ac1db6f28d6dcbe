-- Calendar rows a batch over all landed calendar responses would write, geocoded and with weather area.
WITH raw AS (
  SELECT user_id, fetched_at, landed_at, json_extract(body, '$.items[*]') AS its
  FROM payloads WHERE feed = 'calendar' AND http_status = 200 AND json_valid(body)
), items AS (
  SELECT user_id, fetched_at, landed_at, i - 1 AS pos, its[i] AS it FROM raw, LATERAL (SELECT unnest(generate_series(1, len(its))) AS i)
), rows AS (
  SELECT user_id || ':GCAL_' || json_extract_string(it, '$.id') AS event_id, user_id,
         coalesce(json_extract_string(it, '$.summary'), 'Untitled Event') AS title,
         TRY_CAST(nullif(trim(json_extract_string(it, '$.start.dateTime')), '') AS TIMESTAMPTZ) AS start_time,
         regexp_replace(json_extract_string(it, '$.location'), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS location_raw,
         fetched_at, landed_at, pos
  FROM items WHERE json_extract_string(it, '$.id') IS NOT NULL
), win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, landed_at DESC, pos DESC) AS rn
    FROM rows WHERE start_time IS NOT NULL AND location_raw IS NOT NULL AND location_raw <> '') WHERE rn = 1
), reuse AS (
  SELECT w.event_id, w.user_id, w.title, w.start_time, w.location_raw, s.dest_lat, s.dest_lng, w.fetched_at
  FROM win w JOIN calendar_events s ON s.event_id = w.event_id AND s.location_raw = w.location_raw
  WHERE s.dest_lat IS NOT NULL AND s.dest_lng IS NOT NULL
), miss AS (SELECT * FROM win WHERE event_id NOT IN (SELECT event_id FROM reuse)),
addr_input AS (SELECT location_raw AS address FROM miss UNION ALL SELECT work_address FROM users),
geo_answers AS (SELECT * FROM {{_geo_answers_all}}),
g AS (SELECT * FROM {{_geocode}}),
direct AS (
  SELECT m.event_id, m.user_id, m.title, m.start_time, m.location_raw, g.lat AS dest_lat, g.lng AS dest_lng, m.fetched_at
  FROM miss m JOIN g ON g.address = m.location_raw WHERE g.lat IS NOT NULL
), via_work AS (
  SELECT m.event_id, m.user_id, m.title, m.start_time, u.work_address AS location_raw, g.lat, g.lng, m.fetched_at
  FROM miss m JOIN users u ON u.user_id = m.user_id JOIN g ON g.address = u.work_address
  WHERE g.lat IS NOT NULL AND m.event_id NOT IN (SELECT event_id FROM direct)
), located AS (SELECT * FROM reuse UNION ALL SELECT * FROM direct UNION ALL SELECT * FROM via_work),
wp AS (
  SELECT body FROM payloads WHERE feed = 'weather' AND http_status = 200 AND json_valid(body)
  ORDER BY fetched_at DESC, landed_at DESC LIMIT 1
), meta AS (SELECT json_extract(body, '$.area_metadata[*]') AS m FROM wp),
areas AS (
  SELECT i - 1 AS apos, json_extract_string(m[i], '$.name') AS area,
         TRY_CAST(json_extract(m[i], '$.label_location.latitude') AS DOUBLE) AS alat,
         TRY_CAST(json_extract(m[i], '$.label_location.longitude') AS DOUBLE) AS alng
  FROM meta, LATERAL (SELECT unnest(generate_series(1, len(m))) AS i)
), ok AS (SELECT * FROM areas WHERE alat IS NOT NULL AND alng IS NOT NULL AND alat <> 0 AND alng <> 0),
near AS (
  SELECT event_id, area FROM (
    SELECT l.event_id, ok.area,
           row_number() OVER (PARTITION BY l.event_id ORDER BY 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)), ok.apos) AS rn
    FROM located l CROSS JOIN ok,
    LATERAL (SELECT pow(sin(radians(ok.alat - l.dest_lat) / 2), 2)
                    + cos(radians(l.dest_lat)) * cos(radians(ok.alat)) * pow(sin(radians(ok.alng - l.dest_lng) / 2), 2) AS a)
  ) WHERE rn = 1
)
SELECT l.event_id, l.user_id, l.title, l.start_time, l.location_raw, l.dest_lat, l.dest_lng, n.area AS nearest_weather_area,
       l.fetched_at AS ingested_at
FROM located l LEFT JOIN near n ON n.event_id = l.event_id
