-- Five nearest in-area catalogue stops of every user's origin, by exhaustive search.
WITH pts AS (SELECT * FROM {{detect_origins}}),
st AS (
  SELECT * FROM {{clean_stop_catalog}}
  WHERE Latitude BETWEEN 1.15 AND 1.47 AND Longitude BETWEEN 103.6 AND 104.1
), d AS (
  SELECT p.user_id, s.BusStopCode AS bus_stop_code, s.catalog_pos,
         2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_m
  FROM pts p CROSS JOIN st s,
  LATERAL (SELECT pow(sin(radians(s.Latitude - p.origin_lat) / 2), 2)
                  + cos(radians(p.origin_lat)) * cos(radians(s.Latitude)) * pow(sin(radians(s.Longitude - p.origin_lng) / 2), 2) AS a)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance_m, 3), catalog_pos) AS rank FROM d
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, bus_stop_code, distance_m FROM r WHERE rank <= 5
