-- One row per stop code cut at its first '.', copied from its first catalogue row (nulls included).
SELECT BusStopCode, Description, Latitude, Longitude, catalog_pos FROM (
  SELECT split_part(BusStopCode, '.', 1) AS BusStopCode, Description, Latitude, Longitude, catalog_pos,
         row_number() OVER (PARTITION BY split_part(BusStopCode, '.', 1) ORDER BY catalog_pos) AS rn
  FROM bus_stops) WHERE rn = 1
