-- Catalogue code per bus-leg stop name: exact normalised match, else the 15-character prefix as a substring.
WITH n AS (
  SELECT DISTINCT to_name, lower(regexp_replace(to_name, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g')) AS norm
  FROM route_legs WHERE mode = 'BUS' AND to_name IS NOT NULL AND to_name <> ''
), cat AS (
  SELECT split_part(BusStopCode, '.', 1) AS code, catalog_pos,
         regexp_replace(lower(Description), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS d
  FROM bus_stops WHERE Description IS NOT NULL
), ex AS (
  SELECT n.norm, arg_min(cat.code, cat.catalog_pos) AS code FROM (SELECT DISTINCT norm FROM n) n JOIN cat ON cat.d = n.norm GROUP BY n.norm
), pr AS (
  SELECT n.norm, arg_min(cat.code, cat.catalog_pos) AS code
  FROM (SELECT DISTINCT norm FROM n WHERE norm NOT IN (SELECT norm FROM ex) AND length(left(norm, 15)) >= 5) n
  JOIN cat ON contains(cat.d, left(n.norm, 15)) GROUP BY n.norm
)
SELECT n.to_name, coalesce(ex.code, pr.code) AS bus_stop_code,
       CASE WHEN ex.code IS NOT NULL THEN 'exact' WHEN pr.code IS NOT NULL THEN 'prefix' END AS match
FROM n LEFT JOIN ex ON ex.norm = n.norm LEFT JOIN pr ON pr.norm = n.norm
